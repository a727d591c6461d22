"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _build_components_sql(width: int, threshold_percent: int) -> str:
    """Build a query for the connected components at a Jaccard threshold, using shingles of `width` words."""
    return rf"""
with recursive split as (select doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') as words from documents),
shingles as (
    select distinct doc_id,
        unnest([words[i : i + {width - 1}] for i in range(1, greatest(len(words) - {width - 2}, 2))]) as shingle
    from split where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by all),
overlaps_of as (
    select a.doc_id as a, b.doc_id as b, count(*) as shared from shingles a join shingles b using (shingle) group by all
),
links as (
    select a, b from overlaps_of join sizes x on a = x.doc_id join sizes y on b = y.doc_id
    where 100 * shared >= {threshold_percent} * (x.n + y.n - shared)
),
reach as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reach join links on other = a
)
select doc_id, n as n_shingles, min(other) as component_id, count(*) as component_size
from reach join sizes using (doc_id) group by all
"""


NEAR_DUPLICATE_COMPONENTS = _build_components_sql(5, 80)

MINHASH_COMPONENTS = f"""
select doc_id, n_shingles, component_id, doc_id = component_id as kept, component_size from ({_build_components_sql(3, 85)})
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
with docs as (select doc_id, {_WORDS} as words from documents),
items as (select item_id, {_WORDS} as words from benchmark),
windows as (
    select item_id, unnest([words[i : i + 9] for i in range(1, greatest(len(words) - 8, 2))]) as stretch
    from items where len(words) > 0
),
stretches as (
    select doc_id, unnest(range(1, len(words) + 1)) as start,
        unnest([words[i : i + width - 1] for i in range(1, len(words) + 1)]) as stretch
    from docs, (select distinct len(stretch) as width from windows)
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(start, start + len(stretch))) as word
    from stretches join windows using (stretch)
),
found as (
    select doc_id, count(distinct word) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as listed
    from hits group by all
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, n_hit is not null as contaminated
from docs left join found using (doc_id)
"""
