"""DuckDB reference SQL for the queries in `associations`."""

from starsift.plans.inputs_sql import (
    PARSED_REVIEWS_CTES,
    PLAIN_BETA,
    WORD_TESTS_CTES,
    corpus_ctes,
    correlation,
    denoise,
    key_hash,
    ranked_associations_sql,
    student_tail,
    tokens,
)

_DIRECTION = "if(beta > 0, 'positive', 'negative') as direction"

WORD_SIGNIFICANCE = f"with {corpus_ctes()}, {WORD_TESTS_CTES} from word_tests"

WORD_ASSOCIATIONS = ranked_associations_sql("reviews")

WORD_ASSOCIATION_DRIFT = f"""
with {corpus_ctes()},
dated as materialized (from observations where unix_review_time between -62135596800 and 253402300799),
yearly as (
    select word, year(make_timestamp(unix_review_time * 1000000))::int as year, count(*) as n, {PLAIN_BETA} as beta
    from dated group by all
)
select this.*, {denoise("this.beta - last.beta")} as change
from yearly this left join yearly last on this.word = last.word and this.year = last.year + 1"""

TARGET_WORD_ASSOCIATIONS = f"""
with {corpus_ctes()},
betas as (
    select asin, word, count(*) as n, {PLAIN_BETA} as beta from observations where asin in (from targets) group by all
)
select asin, {_DIRECTION},
    row_number() over (partition by asin, beta > 0 order by round(abs(beta), 9) desc, word)::int as rank, word, beta, n
from betas where round(beta, 9) != 0 qualify rank <= 20"""

PHRASE_ASSOCIATIONS = f"""
with {corpus_ctes(terms="[tokens[i] || ' ' || tokens[i + 1] for i in range(1, len(tokens))]")},
betas as (
    select word, sum(occurrences)::bigint as occurrences, {correlation("x", "y")} as beta from observations group by all
)
select {_DIRECTION}, row_number() over (partition by beta > 0 order by round(abs(beta), 9) desc, word)::int as rank,
    word as phrase, occurrences, beta
from betas where round(beta, 9) != 0 qualify rank <= 20"""

WITHIN_PRODUCT_WORD_ASSOCIATIONS = f"""
with {corpus_ctes()},
means as (select word, asin, avg(x) as mean_x, avg(y) as mean_y from observations group by all),
residuals as (
    select word, x, y, {denoise("x - mean_x")} as dx, {denoise("y - mean_y")} as dy
    from observations join means using (word, asin)
)
select word, {denoise(correlation("x", "y"))} as beta_pooled, {denoise(correlation("dx", "dy"))} as beta_within
from vocabulary left join residuals using (word) group by word"""

SAMPLED_WORD_ASSOCIATIONS = f"""
with {corpus_ctes()},
overall as (select word, {PLAIN_BETA} as beta_full from observations group by word),
sampled as (
    select word, count(*) as n, {PLAIN_BETA} as beta_sample from observations
    where doc in (select doc from docs where {key_hash("reviewer_id")} % 100 < 2) group by word
)
select word, coalesce(n, 0) as n_sample, beta_full, beta_sample from overall left join sampled using (word)"""

WORD_FALSE_DISCOVERY = f"""
with {corpus_ctes()},
corpus as (select count(*) as n, avg(overall) as mean_y, stddev_pop(overall) as sd_y from docs),
sparse as (select word, occurrences / n_distinct as x, overall as y from counts join docs using (doc)),
moments as materialized (
    select word, n, sd_y, sum(x * (y - mean_y)) / n as covariance, sum(x * x) / n - pow(sum(x) / n, 2) as variance
    from sparse, corpus group by word, n, sd_y having n >= 3 and sd_y > 1e-12 and variance > 1e-14
),
betas as materialized (
    select word, n - 2 as dof, {denoise("covariance / sqrt(variance) / sd_y")} as beta from moments
    where 1 - beta * beta >= 1e-9
),
tests as materialized (
    select word, beta, {student_tail("t", "dof", sides=2)} as p
    from (select *, beta * sqrt(dof / (1 - beta * beta)) as t from betas)
),
ranked as (select *, row_number() over (order by p) as position, count(*) over () as m from tests)
select word, beta, p, min(p * m / position) over (order by position desc) as q, q <= 0.05 as discovered from ranked"""

WORD_COOCCURRENCE = f"""
with {corpus_ctes()},
present as materialized (select doc, word, x from observations where x > 0),
scales as (
    select word, count(*) as n, avg(x) as mean, if(min(x) < max(x), stddev_pop(x), null) as sd
    from observations group by all
),
pairs as (
    select a.word as word_a, b.word as word_b, count(*) as n_both, sum(a.x * b.x) as product
    from present a join present b on a.doc = b.doc and a.word < b.word group by all
)
select word_a, word_b, n_both, {denoise("(product / a.n - a.mean * b.mean) / (a.sd * b.sd)")} as r
from pairs join scales a on a.word = word_a join scales b on b.word = word_b"""

LEXICON_REVIEW_SCORES = f"""
with {PARSED_REVIEWS_CTES},
weights as (select word, beta from ({WORD_SIGNIFICANCE}) where model = 'plain' and beta is not null),
occurrences as (select line_id, unnest({tokens()}) as word from parsed_reviews)
select line_id, count(distinct weights.word) as n_known,
    {denoise("coalesce(sum(beta), 0) / count(distinct occurrences.word)")} as score
from occurrences left join weights on occurrences.word = weights.word group by line_id"""

PRODUCT_RATING_TREND = f"""
with points as (
    select asin, unix_review_time::double as x, overall as y from reviews
    where asin is not null and unix_review_time is not null and isfinite(overall)
),
fits as materialized (
    select *, beta * sqrt(if(1 - beta * beta >= 1e-9, (n - 2) / (1 - beta * beta), null)) as t
    from (select asin, count(*) as n, {PLAIN_BETA} as beta from points group by asin)
)
select *, {student_tail("t", "(n - 2)")} as p, p * (select count(t) from fits) as p_bonferroni from fits"""

PRODUCT_LENGTH_EFFECT = f"""
with observations as (
    select asin as word, length(review_text) as x, overall as y, verified::double as c from reviews
    where asin is not null and review_text is not null and verified is not null and isfinite(overall)
), {WORD_TESTS_CTES}
select word as asin, n, beta, t, t * sqrt(greatest(1 - xc * xc, 0)) as t_textbook
from t_values join correlations using (word) where model = 'controlled'"""
