"""DuckDB SQL equivalents of the queries in `text`."""

from starsift.plans.inputs_sql import WHITE_SPACE, corpus_ctes, lower, tokens

_WORDS_SUBQUERY = f"(select doc_id, unnest(regexp_extract_all({lower('text')}, '[^{WHITE_SPACE}]+')) as word from documents)"

WORD_COUNT = f"select word, count(*) as n from {_WORDS_SUBQUERY} group by word"

LETTER_STATS = f"""
with letters as (select chr(code::int) as letter from range(97, 123) codes(code)),
texts as materialized (select {lower("text")} as text from documents where text is not null),
counts as (select letter, length(text) - length(replace(text, letter, '')) as k from letters left join texts on true)
select letter, coalesce(sum(k), 0)::bigint as count_sum, coalesce(sum(k * k), 0)::bigint as count_sq_sum,
    count(k) as n, ((sum(k) * 2000 + count(k)) // (2 * count(k))) / 1000 as mean, round(stddev_pop(k), 3) as stddev
from counts group by letter"""

TOKENIZE_REVIEWS = f"""
select distinct review_id, array_to_string(found, ' ') as tokens, len(found) as n_tokens,
    len(list_distinct(found)) as n_distinct
from (select review_id, {tokens()} as found from reviews) where len(found) > 0"""

TERM_COUNTS = f"with {corpus_ctes()} from totals"

TOP_VOCABULARY = f"""
with {corpus_ctes()}
select row_number() over ranking::int as rank, word, n, sum(n) over ranking / (select sum(n) from totals) as coverage
from vocabulary window ranking as (order by n desc, word)"""

RELATIVE_FREQUENCY = f"""
with {corpus_ctes()}
select distinct review_id, word, occurrences, occurrences / n_distinct as rel_freq
from counts join docs using (doc) join vocabulary using (word)"""

CUSTOM_FLAT_MAP = f"""
from (
    select unnest(found) as tag, review_id, unnest(range(len(found))) as position, overall
    from (select *, {tokens()} as found from reviews)
) where left(tag, 1) in ('#', '@')"""

CUSTOM_MAP_REDUCE = f"""
select word, count(distinct doc_id) as n_docs, min(doc_id) as first_doc, max(doc_id) as last_doc,
    count(*) - n_docs as n_extra
from {_WORDS_SUBQUERY} group by word having n_docs >= 2"""
