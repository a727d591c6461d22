"""DuckDB SQL equivalents of the queries in `recommendations`."""

from starsift.plans.inputs_sql import (
    COMPLETE_RATING,
    model_ctes,
    target_ratings_sql,
    truncated,
)

_TOP_PRODUCTS_CTES = f"""
candidates as (
    select reviewer_id, neighbor as asin, {truncated("sum(sim * rating) / sum(sim)")} as score, count(*) as n_sources
    from matrix join neighbors on matrix.asin = target group by reviewer_id, neighbor having count(*) >= 2
),
top_products as (
    select reviewer_id,
        row_number() over (partition by reviewer_id order by score desc, n_sources desc, asin)::int as rank,
        asin, score, n_sources
    from candidates anti join matrix using (asin, reviewer_id) qualify rank <= 10
)"""

_HOLDOUT_CTES = f"""{model_ctes("(from reviews where unix_review_time < 1688169600)", targets="matrix")},
later as (
    select asin, reviewer_id, overall as actual from reviews where {COMPLETE_RATING} and unix_review_time >= 1688169600
    qualify row_number() over (partition by asin, reviewer_id order by unix_review_time desc, overall desc) = 1
),
test as materialized (
    from later anti join matrix using (asin, reviewer_id)
    where asin in (select asin from matrix) and reviewer_id in (select reviewer_id from matrix)
)"""

RECOMMEND = target_ratings_sql("reviews")

NEIGHBOR_RATINGS = f"with {model_ctes()} select target, reviewer_id, neighbor, sim, rating from evidence"

PREDICT_RATINGS = f"with {model_ctes()} from predictions"

PREDICTION_EVIDENCE = f"""
with {model_ctes()}
select target, reviewer_id, neighbor, sim, rating, sim / sum(sim) over (partition by target, reviewer_id) as weight
from evidence join predictions using (target, reviewer_id) where observed is null"""

BASELINE_ADJUSTED_PREDICTIONS = f"""
with {model_ctes()},
means as (select asin as target, avg(rating) as target_mean from matrix group by asin)
select target, reviewer_id, min(target_mean) + sum(sim * centered) / sum(sim) as adjusted,
    predicted as plain, n_neighbors
from evidence join predictions using (target, reviewer_id) join means using (target)
where observed is null group by all"""

TOP_USERS_PER_TARGET = f"""
with {model_ctes()}
select target, row_number() over (partition by target order by rating desc, n_neighbors desc, reviewer_id)::int as rank,
    reviewer_id, rating, n_neighbors
from (select *, {truncated("predicted")} as rating from predictions where observed is null) qualify rank <= 100"""

TARGET_COVERAGE = f"""
with {model_ctes()}
select *, case
    when n_raters = 0 then 'unknown' when n_raters < 25 then 'too_few_raters'
    when n_observed = 0 then 'no_active_raters' when n_neighbors < 2 then 'too_few_neighbors'
    when n_predicted = 0 then 'no_candidates' else 'served' end as status
from (
    select asin,
        (select count(*) from latest where latest.asin = wanted.asin) as n_raters,
        (select count(*) from matrix where matrix.asin = wanted.asin) as n_observed,
        (select count(*) from neighbors where target = wanted.asin) as n_neighbors,
        (select count(*) from predictions where target = wanted.asin and observed is null) as n_predicted
    from (select distinct asin from targets where asin is not null) wanted
)"""

TOP_PRODUCTS_PER_USER = (
    f"with {model_ctes(targets='matrix')}, {_TOP_PRODUCTS_CTES} from top_products"
)

RECOMMENDER_HOLDOUT_ERROR = f"""
with {_HOLDOUT_CTES},
sizes(k) as (values (5), (10), (20), (50)),
means as (select asin, avg(rating) as baseline from matrix group by asin),
predicted as (
    select k, asin, test.reviewer_id, actual, baseline, sum(sim * rating) / sum(sim) as predicted
    from test join means using (asin)
        join evidence on target = asin and evidence.reviewer_id = test.reviewer_id
        join sizes on rank <= k
    group by all having count(*) >= 2
)
select k, (select count(*) from test) as n_test, count(predicted) as n_predicted,
    sqrt(avg(pow(predicted - actual, 2))) as rmse, avg(abs(predicted - actual)) as mae,
    sqrt(avg(pow(baseline - actual, 2))) as baseline_rmse
from sizes left join predicted using (k) group by k"""

RECOMMENDER_HIT_RATE = f"""
with {_HOLDOUT_CTES}, {_TOP_PRODUCTS_CTES},
scored as (select reviewer_id, count(*) as n_pairs from test group by all),
popular as (
    select reviewer_id, asin
    from (from scored, (select asin, count(*) as n from matrix group by asin))
        anti join matrix using (asin, reviewer_id)
    qualify row_number() over (partition by reviewer_id order by n desc, asin) <= 10
),
lists as materialized (
    select 'neighbors' as method, reviewer_id, asin from top_products semi join scored using (reviewer_id)
    union all select 'popular', * from popular
),
methods(method) as (values ('neighbors'), ('popular')),
hits as (select method, reviewer_id, count(*) as hits from lists join test using (asin, reviewer_id) group by all),
outcomes as (
    select method, reviewer_id, n_pairs, coalesce(hits, 0) as hits
    from (from methods, scored) left join hits using (method, reviewer_id)
)
select method, count(reviewer_id) as n_reviewers, coalesce(sum(hits), 0)::bigint as n_hits,
    avg((hits > 0)::int) as hit_rate, avg(hits / n_pairs) as recall,
    (select count(distinct asin) from lists where lists.method = methods.method) as n_products
from methods left join outcomes using (method) group by methods.method"""
