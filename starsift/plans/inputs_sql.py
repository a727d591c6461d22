"""Building blocks of the DuckDB statements in the `*_sql` modules.

Each statement says what the query of the same name returns, in the most literal way and with no
thought for scale. The tests compare the two.
"""

WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x{85}"

# Dirty lines make DuckDB's JSON functions raise, so they are swapped for an empty object first.
PARSED_REVIEWS_CTES = """
objects as materialized (
    select *, if(well_formed, line, '{}') as object
    from (select *, coalesce(try(json_type(line)) = 'OBJECT', false) as well_formed from review_lines)
),
parsed_reviews as materialized (
    select line_id, batch_no, line, well_formed,
        if(json_type(object, 'asin') = 'VARCHAR', object ->> 'asin', null) as asin,
        if(json_type(object, 'reviewerID') = 'VARCHAR', object ->> 'reviewerID', null) as reviewer_id,
        if(json_type(object, 'overall') in ('DOUBLE', 'BIGINT', 'UBIGINT'),
            try_cast(object ->> 'overall' as double), null) as overall,
        if(json_type(object, 'verified') = 'BOOLEAN', (object ->> 'verified') = 'true', null) as verified,
        if(json_type(object, 'unixReviewTime') in ('BIGINT', 'UBIGINT'),
            try_cast(object ->> 'unixReviewTime' as bigint), null) as unix_review_time,
        if(json_type(object, 'reviewText') = 'VARCHAR', object ->> 'reviewText', null) as review_text
    from objects
)"""

PARSED_PAYMENTS_CTES = rf"""
split_lines as (
    select *, string_split(regexp_replace(line, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), ',') as fields
    from transaction_lines
),
judged_lines as (
    select *, case
        when len(fields) < 4 then 'too_few_fields'
        when regexp_full_match(fields[-1], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            and isfinite(try_cast(fields[-1] as double)) then 'loaded'
        else 'bad_amount' end as status
    from split_lines
),
parsed_payments as materialized (
    select line_id, batch_no, status,
        if(status = 'loaded', fields[3], null) as user_id,
        if(status = 'loaded' and regexp_full_match(fields[2], '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_strptime(fields[2], '%Y-%m-%d %H:%M:%S'), null) as ts,
        if(status = 'loaded', try_cast(fields[-1] as double), null) as amount
    from judged_lines
),
new_payments as (from parsed_payments where status = 'loaded')"""

PAYMENTS_CTE = (
    "payments as (from transaction_log where user_id is not null and isfinite(amount))"
)

FRACTIONS_CTE = "fractions(fraction, accepted, buckets) as (values (0.02::double, 2, 100), (0.005::double, 5, 1000))"

COMPLETE_RATING = "asin is not null and reviewer_id is not null and unix_review_time is not null and isfinite(overall)"


def denoise(value: str) -> str:
    return f"if(abs({value}) < 1e-9, 0, {value})"


def truncated(value: str) -> str:
    return f"trunc(round({value} * 1000, 6)) / 1000"


def correlation(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) and min({y}) < max({y}), corr({x}, {y}), null)"


def digest(key: str = "user_id") -> str:
    return f"md5('42:' || {key})"


def key_hash(key: str = "user_id") -> str:
    return f"('0x' || left({digest(key)}, 8))::bigint"


def tokens(text: str = "review_text") -> str:
    return f"""regexp_extract_all({lower(text)}, '[.,!?;"]|[#@]?[a-z0-9_-]+(''[a-z]{{1,3}})?')"""


def lower(text: str) -> str:
    """DuckDB lowers one character at a time, which loses the dot of a dotted capital I."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def student_tail(t: str, dof: str, sides: int = 1) -> str:
    """Integrate Student's density from |t| upward by double-exponential quadrature."""
    scale = f"(({dof} + {t} * {t}) / ({dof} + 1) / (1 + abs({t})))"
    offset = f"({scale} * exp(pi() / 2 * sinh(node / 32)))"
    log_density = (
        f"lgamma((greatest({dof}, 1) + 1) / 2) - lgamma(greatest({dof}, 1) / 2) - ln(greatest({dof}, 1) * pi()) / 2"
        f" - ({dof} + 1) / 2 * ln(1 + pow(abs({t}) + {offset}, 2) / greatest({dof}, 1))"
    )
    tail = f"list_sum([exp({log_density}) * {offset} * pi() / 2 * cosh(node / 32) / 32 for node in range(-130, 130)])"
    return f"[if(tail < 1e-300, 0, tail) for tail in [{sides} * {tail}]][1]"


def matrix_ctes(source: str = "reviews") -> str:
    """The stages from reviews to `matrix` and `centered`."""
    return f"""
complete as (from {source} where {COMPLETE_RATING}),
latest as (
    select asin, reviewer_id, overall as rating, unix_review_time from complete
    qualify row_number() over (partition by asin, reviewer_id order by unix_review_time desc, overall desc) = 1
),
of_rated_products as (from latest qualify count(*) over (partition by asin) >= 25),
matrix as materialized (
    select asin, reviewer_id, rating from of_rated_products qualify count(*) over (partition by reviewer_id) >= 5
),
centered as (
    select *, {denoise("rating - product_mean")} as centered
    from (select *, avg(rating) over (partition by asin) as product_mean from matrix)
)"""


def model_ctes(source: str = "reviews", targets: str = "targets") -> str:
    """`matrix_of`, followed by `similarities`, `neighbors`, `evidence` and `predictions`."""
    return f"""{matrix_ctes(source)},
similarities as (
    select a.asin as target, b.asin as neighbor, count(*) as n_common,
        sum(a.centered * b.centered) / sqrt(
            (sum(a.centered * a.centered) + pow(2, -52)) * (sum(b.centered * b.centered) + pow(2, -52))) as sim
    from centered a join centered b on a.reviewer_id = b.reviewer_id and a.asin != b.asin
    where a.asin in (select asin from {targets})
    group by all having count(*) >= 2
),
neighbors as materialized (
    select *, row_number() over (partition by target order by round(sim, 9) desc, n_common desc, neighbor)::int as rank
    from similarities where round(sim, 9) > 0 qualify rank <= 50
),
evidence as (select * exclude (asin) from neighbors join centered on asin = neighbor),
predictions as (
    select target, e.reviewer_id, sum(sim * e.rating) / sum(sim) as predicted, count(*) as n_neighbors,
        m.rating as observed
    from evidence e left join matrix m on m.asin = target and m.reviewer_id = e.reviewer_id
    group by all having count(*) >= 2
)"""


def target_ratings_sql(source: str) -> str:
    """A statement for all observed and predicted ratings of the targets."""
    return f"""
with {model_ctes(source)}
select asin, reviewer_id, rating, false as is_predicted from matrix where asin in (from targets)
union all
select target, reviewer_id, {truncated("predicted")}, true from predictions where observed is null"""


def corpus_ctes(
    source: str = "reviews", terms: str = "tokens", words: str = "vocabulary"
) -> str:
    """`docs`, their term `counts`, the `vocabulary`, and `observations` of every doc on each of `words`."""
    return f"""
docs as materialized (
    select *, row_number() over () as doc, len(list_distinct(tokens)) as n_distinct
    from (select *, {tokens()} as tokens from {source})
    where isfinite(overall) and verified is not null and len(tokens) > 0
),
counts as materialized (
    select doc, word, count(*) as occurrences from (select doc, unnest({terms}) as word from docs) group by all
),
totals as (select word, sum(occurrences)::bigint as n, count(*) as n_reviews from counts group by all),
vocabulary as materialized (from totals order by n desc, word limit 1000),
observations as (
    select doc, word, asin, reviewer_id, unix_review_time, coalesce(occurrences, 0) as occurrences,
        coalesce(occurrences, 0) / n_distinct as x, overall as y, verified::double as c
    from (select * from docs, (select word from {words})) left join counts using (doc, word)
)"""


PLAIN_BETA = f"if(count(*) >= 3, {denoise(correlation('x', 'y'))}, null)"

# Follows `corpus_of`. The controlled model solves its two normal equations for beta and beta_c.
WORD_TESTS_CTES = f"""
correlations as (
    select word, count(*) as n, {correlation("x", "y")} as xy, {correlation("x", "c")} as xc,
        {correlation("c", "y")} as cy
    from observations group by word
),
fits as (
    select word, 'plain' as model, n - 2 as dof, xy as beta, xy * xy as r_squared from correlations
    union all
    select word, 'controlled', n - 3, if(1 - xc * xc >= 1e-9, (xy - xc * cy) / (1 - xc * xc), null) as beta,
        beta * xy + (cy - xc * xy) / (1 - xc * xc) * cy
    from correlations
),
t_values as materialized (
    select *, beta * sqrt(if(1 - r_squared >= 1e-9 and dof >= 1, dof / (1 - r_squared), null)) as t
    from (select * replace (if(dof >= 1, {denoise("beta")}, null) as beta) from fits)
),
word_tests as (
    select word, model, dof, beta, t, {student_tail("t", "dof")} as p, 1000 * p as p_bonferroni from t_values
)"""


def ranked_associations_sql(source: str) -> str:
    """A statement for the four lists of the strongest words."""
    return f"""
with {corpus_ctes(source)}, {WORD_TESTS_CTES}
select model, if(beta > 0, 'positive', 'negative') as direction,
    row_number() over (
        partition by model, beta > 0 order by round(abs(beta), 9) desc, round(abs(t), 9) desc, word)::int as rank,
    word, beta, t, p_bonferroni
from word_tests where beta != 0 qualify rank <= 20"""
