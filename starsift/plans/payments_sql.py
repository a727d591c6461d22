"""DuckDB reference SQL for the queries in `payments`."""

from starsift.plans.inputs_sql import (
    FRACTIONS_CTE,
    PAYMENTS_CTE,
    denoise,
    digest,
    key_hash,
)

SAMPLE_USERS_EXACT = f"""
with chosen as (
    from (select distinct user_id from transaction_log where user_id is not null)
    qualify row_number() over (order by {digest()}, user_id) <= count(*) over () // 100
)
select txn_id, user_id, ts, amount from transaction_log where user_id in (from chosen)"""

SAMPLE_USERS_HASH = f"select txn_id, user_id, ts, amount from transaction_log where {key_hash()} % 100 < 1"

SAMPLE_STATS = f"""
with {PAYMENTS_CTE},
drawn as (
    select amount, {key_hash()} % 100 < 1 as hash,
        dense_rank() over (order by {digest()}, user_id) <= count(distinct user_id) over () // 100 as exact
    from payments
)
select method, count(amount) as n, avg(amount) as mean, stddev_pop(amount) as stddev
from (values ('exact'), ('hash')) methods(method) left join drawn on if(method = 'exact', exact, hash)
group by method"""

DELIVERY_AMOUNT_MOMENTS = f"""
with {PAYMENTS_CTE}
select batch_no, count(*) as n, sum(amount) as total, sum(amount * amount) as sum_sq, avg(amount) as mean,
    stddev_pop(amount) as stddev
from payments group by batch_no"""


def _zscore(window: str) -> str:
    score = f"(amount - avg(amount) over {window}) / stddev_pop(amount) over {window}"
    return f"if(min(amount) over {window} < max(amount) over {window}, {denoise(score)}, null)"


AMOUNT_ZSCORES = f"""
with {PAYMENTS_CTE}
select *, {_zscore("()")} as z_all, {_zscore("(partition by user_id)")} as z_user
from (select distinct txn_id, user_id, amount from payments)"""

SAMPLE_CONFIDENCE_INTERVAL = f"""
with {PAYMENTS_CTE}, {FRACTIONS_CTE},
users as (
    select fraction, user_id, sum(amount) as total, count(*) as k
    from payments join fractions on {key_hash()} % buckets < accepted group by all
),
pooled as (
    select *, sum(total) over (partition by fraction) / sum(k) over (partition by fraction) as pooled_mean from users
)
select fraction, count(user_id) as n_users, coalesce(sum(k), 0)::bigint as n, min(pooled_mean) as mean,
    sqrt((1 - fraction) * n_users / nullif(n_users - 1, 0) * sum(pow(total - pooled_mean * k, 2))) / n as std_error,
    mean - 1.96 * std_error as ci_low, mean + 1.96 * std_error as ci_high
from fractions left join pooled using (fraction) group by fraction"""

SAMPLE_REPLICATES = f"""
with {PAYMENTS_CTE}
select replicate::int as replicate, count(distinct user_id) as n_users, count(amount) as n, avg(amount) as mean,
    stddev_pop(amount) as stddev, avg(amount) - (select avg(amount) from payments) as mean_error,
    stddev_pop(amount) - (select stddev_pop(amount) from payments) as stddev_error
from range(50) replicates(replicate) left join payments on {key_hash()} % 100 // 2 = replicate group by replicate"""

STRATIFIED_USER_SAMPLE = f"""
with {PAYMENTS_CTE},
chosen as (
    select *, count(*) over (partition by stratum) as n_users, (n_users + 49) // 50 as n_sampled
    from (select user_id, length(count(*)::varchar)::int as stratum from payments group by user_id)
    qualify row_number() over (partition by stratum order by {digest()}, user_id) <= n_sampled
)
select stratum, n_users, n_sampled, count(*) as n, avg(amount) as mean, stddev_pop(amount) as stddev,
    sum(amount) * n_users / n_sampled as est_total
from payments join chosen using (user_id) group by stratum, n_users, n_sampled"""
