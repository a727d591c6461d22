"""DuckDB SQL equivalents of the queries in `ratings`."""

from starsift.plans.inputs_sql import COMPLETE_RATING, denoise, matrix_ctes, model_ctes
from starsift.plans.text_sql import RELATIVE_FREQUENCY

UTILITY_MATRIX = f"with {matrix_ctes()} from matrix"

UTILITY_MATRIX_EXPORT = f"""
with {matrix_ctes()}
select asin, row_number() over (partition by asin order by reviewer_id) as position, reviewer_id, rating,
    count(*) over (partition by asin) as n_raters
from matrix"""

LATEST_REVIEWS = f"""
select asin, reviewer_id, review_id, overall, verified, unix_review_time, review_text,
    count(distinct review_id) over (partition by asin, reviewer_id) as n_versions
from reviews where {COMPLETE_RATING}
qualify row_number() over (
    partition by asin, reviewer_id order by unix_review_time desc, overall desc, review_id desc) = 1"""

_ACTIVE_RATING_CONDITION = (
    "old.valid_from < now.valid_from and coalesce(old.valid_to >= now.valid_from, true)"
)

RATING_HISTORY = f"""
with periods as materialized (
    select asin, reviewer_id, unix_review_time as valid_from,
        lead(unix_review_time) over (partition by asin, reviewer_id order by unix_review_time) as valid_to,
        max(overall) as rating
    from reviews where {COMPLETE_RATING} group by asin, reviewer_id, unix_review_time
)
select now.* replace ({denoise("now.rating")} as rating), product.*, reviewer.*
from periods now, (
    select count(*) as product_raters, {denoise("avg(old.rating)")} as product_mean
    from periods old where old.asin = now.asin and {_ACTIVE_RATING_CONDITION}
) product, (
    select count(*) as reviewer_products, {denoise("avg(old.rating)")} as reviewer_mean
    from periods old where old.reviewer_id = now.reviewer_id and {_ACTIVE_RATING_CONDITION}
) reviewer"""

_FUNNEL_AGGREGATES = """count(*) as n_rows, count(distinct asin) as n_products, count(distinct reviewer_id) as n_reviewers,
    avg(rating) filter (isfinite(rating)) as mean_rating"""

RATING_FILTER_FUNNEL = f"""
with {matrix_ctes()}
select 'raw' as stage, {_FUNNEL_AGGREGATES} from (select *, overall as rating from reviews)
union all select 'complete', {_FUNNEL_AGGREGATES} from (select *, overall as rating from complete)
union all select 'latest', {_FUNNEL_AGGREGATES} from latest
union all select 'products', {_FUNNEL_AGGREGATES} from of_rated_products
union all select 'reviewers', {_FUNNEL_AGGREGATES} from matrix"""

SUPPORT_CORE = f"""
with recursive {matrix_ctes()},
peeled(asin, reviewer_id, rating, stable) as (
    select asin, reviewer_id, rating, false from latest
    union all
    select asin, reviewer_id, rating, bool_and(supported) over ()
    from (
        select *, count(*) over (partition by asin) >= 25 and count(*) over (partition by reviewer_id) >= 5 as supported
        from peeled where not stable
    ) qualify supported
)
select asin, reviewer_id, rating from peeled where stable"""

CENTERED_RATINGS = f"with {matrix_ctes()} from centered"

CO_RATINGS = f"""
with {matrix_ctes()}
select a.asin as target, b.asin as neighbor, reviewer_id, a.rating as target_rating, b.rating as neighbor_rating
from matrix a join matrix b using (reviewer_id) where a.asin != b.asin and a.asin in (from targets)"""

ITEM_SIMILARITY = f"with {model_ctes()} select target, neighbor, {denoise('sim')} as sim, n_common from similarities"

TOP_NEIGHBORS = (
    f"with {model_ctes()} select target, rank, neighbor, sim, n_common from neighbors"
)

ALL_ITEM_NEIGHBORS = f"""
with {model_ctes(targets="matrix")} select target as asin, rank, neighbor, sim, n_common from neighbors"""

APPROX_SIMILAR_PRODUCTS = f"""
with {model_ctes(targets="matrix")}
select target as asin_a, neighbor as asin_b, sim as sim_estimate
from similarities where target < neighbor and n_common >= 10 and round(sim, 9) >= 0.5"""

PRODUCT_FAMILIES = f"""
with recursive {model_ctes(targets="matrix")},
links as materialized (from similarities where n_common >= 10 and round(sim, 9) >= 0.6),
reach(asin, member) as (
    select distinct asin, asin from matrix
    union
    select asin, neighbor from reach join links on member = target
)
select asin, min(member) as family, count(*) as family_size from reach group by asin"""

PRODUCT_BUNDLES = f"""
with recursive {matrix_ctes()},
products as materialized (select asin, list(reviewer_id) as raters from matrix group by asin),
frequent(members, reviewers) as (
    select [asin], raters from products where len(raters) >= 25
    union all
    select list_append(members, asin), list_intersect(reviewers, raters) as both_rated
    from frequent join products on asin > members[-1] where len(both_rated) >= 25
),
closed as (
    select members, len(reviewers) as support, unnest(members) as asin from frequent own
    where len(members) >= 2 and not exists (
        from products where not list_contains(own.members, asin) and list_has_all(raters, own.reviewers))
)
select array_to_string(closed.members, ',') as bundle, asin, len(closed.members) as n_products, support as n_reviewers,
    support / len(others.reviewers) as confidence,
    confidence / (len(raters) / (select count(distinct reviewer_id) from matrix)) as lift
from closed join products using (asin)
    join frequent others on others.members = [member for member in closed.members if member != asin]"""

LOCKSTEP_REVIEWER_GROUPS = f"""
with recursive {matrix_ctes()},
coincidences as materialized (
    select a.reviewer_id, b.reviewer_id as other, asin
    from latest a join latest b using (asin, rating)
    where a.reviewer_id != b.reviewer_id and abs(a.unix_review_time::hugeint - b.unix_review_time) <= 2592000
    qualify count(*) over (partition by a.reviewer_id, b.reviewer_id) >= 3
),
reach(reviewer_id, member) as (
    select distinct reviewer_id, reviewer_id from coincidences
    union
    select reach.reviewer_id, other from reach join coincidences on member = coincidences.reviewer_id
)
from (select reviewer_id, min(member) as group_id, count(*) as group_size from reach group by all) join (
    select reviewer_id, count(distinct other) as n_links, count(distinct asin) as n_products
    from coincidences group by all
) using (reviewer_id)"""

PRODUCT_TEXT_NEIGHBORS = f"""
with sums as materialized (
    select asin, word, sum(rel_freq) as total
    from ({RELATIVE_FREQUENCY}) join (select distinct review_id, asin from reviews) using (review_id)
    where asin is not null group by all
),
weights as materialized (
    select asin, word, total * ln((select count(distinct asin) from sums) / count(*) over (partition by word)) as weight
    from sums
),
units as materialized (
    select asin, word, weight / sqrt(sum(weight * weight) over (partition by asin)) as weight
    from weights where weight > 0
),
sims as (
    select a.asin as target, b.asin as neighbor, sum(a.weight * b.weight) as sim
    from (from units where asin in (from targets)) a join units b using (word) where a.asin != b.asin group by all
)
select target, row_number() over (partition by target order by round(sim, 9) desc, neighbor)::int as rank, neighbor, sim
from sims where round(sim, 9) > 0 qualify rank <= 10"""
