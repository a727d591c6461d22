"""DuckDB SQL for the results of the queries in `streams` once all input has been processed."""

from starsift.plans.inputs_sql import (
    COMPLETE_RATING,
    FRACTIONS_CTE,
    PARSED_PAYMENTS_CTES,
    PARSED_REVIEWS_CTES,
    PAYMENTS_CTE,
    WORD_TESTS_CTES,
    corpus_ctes,
    digest,
    key_hash,
    matrix_ctes,
    model_ctes,
)
from starsift.plans.text_sql import TOP_VOCABULARY, WORD_COUNT

_AMOUNT_AGGREGATES = (
    "count(amount) as n, avg(amount) as mean, stddev_pop(amount) as stddev"
)

STREAM_SAMPLE_STATS = f"""
with {PARSED_PAYMENTS_CTES}, {FRACTIONS_CTE}
select fraction, {_AMOUNT_AGGREGATES}
from fractions left join new_payments on {key_hash()} % buckets < accepted group by fraction"""

STREAM_TRANSACTION_INGEST = (
    f"with {PARSED_PAYMENTS_CTES} select user_id, ts, amount from new_payments"
)

STREAM_DAILY_SAMPLE_STATS = f"""
with {PAYMENTS_CTE}
select ts::date as day, {_AMOUNT_AGGREGATES}
from (select distinct * from payments) where ts is not null and {key_hash()} % 100 < 2 group by day"""

STREAM_FIXED_SIZE_USER_SAMPLE = f"""
with {PAYMENTS_CTE}
select row_number() over (order by {digest()}, user_id)::int as rank, user_id, {_AMOUNT_AGGREGATES}
from payments group by user_id qualify rank <= 100"""

STREAM_WORD_COUNT = WORD_COUNT

STREAM_WORD_ASSOCIATIONS = f"""
with {PARSED_REVIEWS_CTES}, listed as materialized ({TOP_VOCABULARY}),
{corpus_ctes("parsed_reviews", words="listed")}, {WORD_TESTS_CTES}
select word, (select count(*) from docs) as n, coalesce(n_reviews, 0) as n_with,
    (select beta from t_values where model = 'plain' and t_values.word = listed.word) as beta_plain,
    (select beta from t_values where model = 'controlled' and t_values.word = listed.word) as beta_controlled
from listed left join totals using (word)"""

STREAM_LATEST_RATINGS = (
    f"with {PARSED_REVIEWS_CTES}, {matrix_ctes('parsed_reviews')} from latest"
)

STREAM_PRODUCT_SUPPORT = f"""
with {matrix_ctes()},
arrivals as (select asin, reviewer_id, min(batch_no) as batch_no from complete group by all)
select asin, count(*) as n_raters, avg(rating) as mean_rating, list(batch_no order by batch_no)[25] as supported_since
from latest join arrivals using (asin, reviewer_id) group by asin"""

STREAM_RATING_PREDICTIONS = f"""
with {PARSED_REVIEWS_CTES}, {model_ctes(targets="matrix")}
select line_id, asin, line.reviewer_id, overall as rating, count(sim) as n_neighbors,
    if(count(sim) >= 2, sum(sim * evidence.rating) / sum(sim), null) as expected
from (from parsed_reviews where {COMPLETE_RATING}) line
    left join evidence on target = asin and evidence.reviewer_id = line.reviewer_id
group by all"""
