"""DuckDB SQL equivalents of the queries in `algebra`."""

from starsift.plans.inputs_sql import correlation, denoise

_MEMBERS_CTE = "members as (from (select label, unnest(elements) as element from labelled_sets) where element is not null)"

_CELLS_CTE = "cells as (select label, i, j, sum(v) as v from matrix_entries where isfinite(v) group by all)"

SET_DIFFERENCE = f"""
with {_MEMBERS_CTE}
select element, count(*) as occurrences, count(*) = 1 as once_only from members
where element not in (select element from members where label is distinct from 'R') group by element"""

SET_OVERLAP = f"""
with {_MEMBERS_CTE},
sets as (
    select label, coalesce(list(distinct element) filter (element is not null), []) as elements
    from (select distinct label from labelled_sets where label is not null) left join members using (label)
    group by label
)
select a.label as left_label, b.label as right_label, len(list_intersect(a.elements, b.elements)) as n_both,
    len(a.elements) - n_both as n_left_only, len(b.elements) - n_both as n_right_only
from sets a join sets b on a.label != b.label"""

SPARSE_DOT = f"""
with entries as (
    select pair_id, side = 0 as on_left, idx, sum(v) as v from vector_entries where isfinite(v) group by all
),
products as (
    select pair_id, a.v * b.v as product
    from entries a join entries b using (pair_id, idx) where a.on_left and not b.on_left
)
select pair_id, {denoise("coalesce(sum(product), 0)")} as dot
from (select distinct pair_id from vector_entries) left join products using (pair_id) group by pair_id"""

SPARSE_MATMUL = f"""
with {_CELLS_CTE}
select a.i, b.j, {denoise("sum(a.v * b.v)")} as v
from cells a join cells b on a.j = b.i where a.label = 'A' and b.label = 'B' group by all"""

MATRIX_POWER_ITERATION = f"""
with recursive {_CELLS_CTE},
links as materialized (
    select i, j, abs(v) / sum(abs(v)) over (partition by i) as share from cells where label = 'A' and v != 0
),
indices as materialized (
    select idx, count(*) over () as n, idx not in (select i from links) as dangling
    from (select distinct unnest([i, j]) as idx from cells where label = 'A')
),
moves as materialized (from links union all select idx, idx, 0 from indices),
walk(step, idx, score) as (
    select 0, idx, 1 / n from indices
    union all
    select step + 1, j, 0.15 / n + 0.85 * (sum(sum(if(dangling, score, 0))) over () / n + sum(score * share))
    from walk join indices using (idx) join moves on i = idx where step < 20 group by step, j, n
)
select idx, score from walk where step = 20"""

DENSE_TO_COORDINATES = """
from (select label, i, unnest(range(len(cells))) as j, unnest(cells) as v from dense_rows) where v != 0"""

DENSE_MATRIX_PRODUCT = f"""
with cells as (from ({DENSE_TO_COORDINATES}) where isfinite(v))
select a.j as a_col, b.j as b_col, {denoise("sum(a.v * b.v)")} as v, count(*) as n_terms
from cells a join cells b using (i) where a.label = 'A' and b.label = 'B' group by all"""

COLUMN_CORRELATIONS = f"""
with features as (from dense_rows where label = 'A'),
filled as (
    select i, j, if(isfinite(cells[j + 1]), cells[j + 1], 0) as v
    from features, (select unnest(range(max(len(cells)))) as j from features)
)
select a.j as col_a, b.j as col_b, count(*) as n, {denoise("covar_pop(a.v, b.v)")} as covariance,
    {denoise(correlation("a.v", "b.v"))} as r
from filled a join filled b on a.i = b.i and a.j < b.j group by all"""
