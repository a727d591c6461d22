"""DuckDB reference SQL for the queries in `deliveries`."""

from starsift.plans.inputs_sql import (
    COMPLETE_RATING,
    FRACTIONS_CTE,
    PARSED_PAYMENTS_CTES,
    PARSED_REVIEWS_CTES,
    PAYMENTS_CTE,
    PLAIN_BETA,
    corpus_ctes,
    digest,
    key_hash,
    matrix_ctes,
    ranked_associations_sql,
    target_ratings_sql,
)

_ALL_REVIEWS = "(from reviews union all by name from parsed_reviews)"

RECOMMEND_TARGET_RATINGS = (
    f"with {PARSED_REVIEWS_CTES} from ({target_ratings_sql('parsed_reviews')})"
)

WORD_RATING_ASSOCIATIONS = (
    f"with {PARSED_REVIEWS_CTES} from ({ranked_associations_sql('parsed_reviews')})"
)

EXACT_SAMPLE_STATS = f"""
with {PARSED_PAYMENTS_CTES}, {FRACTIONS_CTE},
drawn as (
    select *, dense_rank() over (order by {digest()}, user_id) as place, count(distinct user_id) over () as users
    from new_payments
)
select fraction, count(distinct user_id) as n_users, count(amount) as n, avg(amount) as mean,
    stddev_pop(amount) as stddev
from fractions left join drawn on place <= users * accepted // buckets group by fraction"""

SAMPLER_COMPARISON = f"""
with {PARSED_PAYMENTS_CTES}, {FRACTIONS_CTE},
drawn as (
    select *, dense_rank() over (partition by batch_no order by {digest()}, user_id) as place,
        count(distinct user_id) over (partition by batch_no) as users
    from parsed_payments
),
samples as (
    select 'full' as method, 1::double as fraction
    union all by name select unnest(['exact', 'hash']) as method, * from fractions
),
sampled as (
    select batch_no, method, fraction, amount as any_amount, if(case method
        when 'exact' then place <= users * accepted // buckets
        when 'hash' then {key_hash()} % buckets < accepted
        else true end, amount, null) as amount
    from drawn, samples
)
select batch_no, method, fraction, count(amount) as n, avg(amount) as mean, stddev_pop(amount) as stddev,
    avg(amount) - avg(any_amount) as mean_error
from sampled group by all"""

REVIEW_FILE_VALIDATION = f"""
with {PARSED_REVIEWS_CTES}
select batch_no, count(*) as n_lines, count(*) filter (not well_formed) as n_malformed,
    count(*) filter ({COMPLETE_RATING}) as n_for_ratings,
    count(*) filter (review_text is not null and overall is not null and verified is not null) as n_for_words,
    count(*) filter (sighting > 1) as n_repeated, n_malformed = 0 as accepted
from (select *, row_number() over (partition by line order by batch_no, line_id) as sighting from parsed_reviews)
group by batch_no"""

REVIEW_INGEST = f"""
with {PARSED_REVIEWS_CTES}
select line_id, if(well_formed, 'loaded', 'malformed') as status, asin, reviewer_id, overall, verified,
    unix_review_time, review_text
from parsed_reviews"""

TRANSACTION_INGEST = (
    f"with {PARSED_PAYMENTS_CTES} select * exclude (batch_no) from parsed_payments"
)

LATEST_RATINGS_UPSERT = f"""
with {PARSED_REVIEWS_CTES}
select merged.*, case
    when stored.rating is null then 'inserted'
    when stored.rating = merged.rating and stored.unix_review_time = merged.unix_review_time then 'unchanged'
    else 'updated' end as change
from (with {matrix_ctes(_ALL_REVIEWS)} from latest) merged
    left join (with {matrix_ctes()} from latest) stored using (asin, reviewer_id)"""

RECOMMENDATION_REFRESH = f"""
with {PARSED_REVIEWS_CTES}
select asin, reviewer_id, was.rating as old_rating, was.is_predicted as old_predicted, now.rating as new_rating,
    now.is_predicted as new_predicted, case
        when old_rating is null then 'added' when new_rating is null then 'removed'
        when old_rating = new_rating and old_predicted = new_predicted then 'same' else 'changed' end as change
from ({target_ratings_sql("reviews")}) was full join ({target_ratings_sql(_ALL_REVIEWS)}) now using (asin, reviewer_id)"""


def _listed_word_stats_sql(source: str) -> str:
    return f"""
with {corpus_ctes(source, words="listed")}
select word, sum(occurrences)::bigint as n, {PLAIN_BETA} as beta from observations group by word"""


WORD_ASSOCIATION_REFRESH = f"""
with {PARSED_REVIEWS_CTES},
listed as materialized (
    select word, case when was.n is null then 'entered' when now.n is null then 'left' else 'kept' end as change
    from (with {corpus_ctes()} from vocabulary) was
        full join (with {corpus_ctes(_ALL_REVIEWS)} from vocabulary) now using (word)
)
select word, change, coalesce(was.n, 0) as old_n, coalesce(now.n, 0) as new_n,
    was.beta as old_beta, now.beta as new_beta
from listed left join ({_listed_word_stats_sql("reviews")}) was using (word)
    left join ({_listed_word_stats_sql(_ALL_REVIEWS)}) now using (word)"""

USER_MOMENTS_MERGE = f"""
with {PARSED_PAYMENTS_CTES}, {PAYMENTS_CTE}
select user_id, count(*) as n, count(line_id) as n_new, sum(amount) as total, sum(amount * amount) as sum_sq,
    avg(amount) as mean, stddev_pop(amount) as stddev
from (from payments union all by name from new_payments) group by user_id"""
