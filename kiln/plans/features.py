"""Feature transforms over score and embedding vectors.

Layer maths that is useful on tables (activations, clipping, softmax, norms, reductions,
element-wise combinations, slicing and padding, scale and shift, prototype comparisons)
written as Catalyst higher-order expressions: no Python runs per row, and each job is a
single projection over its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import arrays as A
from kiln.operators import metrics as M
from kiln.plans.losses import neighbour_pairs
from kiln.sources.tables import read_table

ELEMENTWISE_SQL = """
SELECT pred_id,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE greatest(0, x) END) AS relu,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x WHEN x > 0 THEN x ELSE 0.01 * x END) AS leaky,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE least(1, greatest(-1, x)) END) AS hardtanh,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x WHEN x <= 1e-6 THEN 0 ELSE x END) AS threshold,
  list_transform(scores, lambda x: 1 / (1 + exp(-x))) AS sigmoid,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x WHEN x > 20 THEN x ELSE ln(1 + exp(x)) END) AS softplus,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x WHEN x > 0 THEN x ELSE exp(x) - 1 END) AS elu,
  list_transform(scores, lambda x: x * x) AS square
FROM predictions
"""

SOFTMAX_SQL = """
WITH r AS (
  SELECT pred_id, scores, len(list_filter(scores, lambda x: isnan(x))) > 0 AS bad,
    list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores))))) AS lse,
    -list_min(scores) + ln(list_sum(list_transform(scores, lambda x: exp(-x + list_min(scores))))) AS lse_neg
  FROM predictions
)
SELECT pred_id,
  CASE WHEN NOT bad THEN list_transform(scores, lambda x: exp(x - lse)) END AS softmax,
  CASE WHEN NOT bad THEN list_transform(scores, lambda x: x - lse) END AS log_softmax,
  CASE WHEN NOT bad THEN list_transform(scores, lambda x: exp(-x - lse_neg)) END AS softmin
FROM r
"""

NORMALIZE_SQL = """
SELECT word,
  list_transform(vector, lambda v: (v / pow(list_sum(list_transform(vector, lambda u: pow(abs(u), 2))) + 1e-10, 1.0 / 2))::FLOAT) AS normalized
FROM word_vectors
"""

REDUCE_SQL = """
SELECT pred_id,
  CASE WHEN len(list_filter(scores, lambda x: isnan(x))) > 0 THEN 'NaN'::DOUBLE ELSE list_sum(scores) END AS sum,
  CASE WHEN len(list_filter(scores, lambda x: isnan(x))) > 0 THEN 'NaN'::DOUBLE ELSE list_sum(scores) / len(scores) END AS mean,
  CASE WHEN len(list_filter(scores, lambda x: isnan(x))) = 0 THEN list_max(scores) END AS max,
  CASE WHEN len(list_filter(scores, lambda x: isnan(x))) = 0 THEN list_min(scores) END AS min
FROM predictions
"""

_PAIRS = """
labelled AS (
  SELECT * FROM predictions
  WHERE label BETWEEN 1 AND 10 AND len(list_filter(scores, lambda x: isnan(x))) = 0
),
pairs AS (
  SELECT model, pred_id, scores AS a,
    lead(scores) OVER (PARTITION BY model ORDER BY pred_id) AS b,
    lead(pred_id) OVER (PARTITION BY model ORDER BY pred_id) AS next_id
  FROM labelled
),
linked AS (SELECT * FROM pairs WHERE b IS NOT NULL)"""

SIMILARITY_SQL = f"""
WITH {_PAIRS},
s AS (
  SELECT pred_id, next_id,
    list_sum(list_transform(range(1, len(a) + 1), lambda i: a[i] * b[i])) AS dot,
    sqrt(list_sum(list_transform(range(1, len(a) + 1), lambda i: (a[i] - b[i]) * (a[i] - b[i])))) AS distance,
    sqrt(list_sum(list_transform(a, lambda v: v * v))) AS na,
    sqrt(list_sum(list_transform(b, lambda v: v * v))) AS nb
  FROM linked
)
SELECT pred_id, next_id, dot, distance, CASE WHEN na > 0 AND nb > 0 THEN dot / (na * nb) END AS cosine FROM s
"""

COMBINE_SQL = f"""
WITH {_PAIRS}
SELECT pred_id,
  list_transform(range(1, len(a) + 1), lambda i: a[i] + b[i]) AS add,
  list_transform(range(1, len(a) + 1), lambda i: a[i] - b[i]) AS sub,
  list_transform(range(1, len(a) + 1), lambda i: a[i] * b[i]) AS mul,
  list_transform(range(1, len(a) + 1), lambda i: CASE WHEN b[i] = 0 THEN
     CASE WHEN a[i] = 0 THEN 'NaN'::DOUBLE WHEN a[i] > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END
     ELSE a[i] / b[i] END) AS div,
  list_transform(range(1, len(a) + 1), lambda i: greatest(a[i], b[i])) AS max,
  list_transform(range(1, len(a) + 1), lambda i: least(a[i], b[i])) AS min,
  list_concat(a, b) AS concat,
  list_transform(range(1, len(a) + 1), lambda i: (1 / (1 + exp(-a[1]))) * a[i] + (1 - 1 / (1 + exp(-a[1]))) * b[i]) AS mix
FROM linked
"""

PROJECT_SQL = """
SELECT pred_id,
  list_transform(range(1, len(scores) + 1), lambda i: scores[i] * i) AS cmul,
  list_transform(range(1, len(scores) + 1), lambda i: scores[i] + (-i / 10.0)) AS cadd,
  list_transform(scores, lambda x: 2.0 * x + 1.0) AS affine
FROM predictions
"""

SLICE_PAD_SQL = """
SELECT pred_id,
  scores[3] AS selected,
  scores[3:6] AS narrowed,
  list_concat([0.0, 0.0]::DOUBLE[], scores) AS padded,
  list_reverse(scores) AS reversed
FROM predictions
"""

PROTOTYPES_SQL = """
WITH clean AS (
  SELECT * FROM predictions WHERE len(list_filter(scores, lambda x: isnan(x))) = 0
),
cells AS (SELECT label, unnest(scores) AS x, unnest(range(1, len(scores) + 1)) AS i FROM clean WHERE label BETWEEN 1 AND 10),
proto AS (SELECT label AS c, i, avg(x) AS p FROM cells GROUP BY label, i),
rows AS (SELECT pred_id, unnest(scores) AS x, unnest(range(1, len(scores) + 1)) AS i FROM clean),
classes AS (SELECT unnest(range(1, 11)) AS c),
per AS (
  SELECT r.pred_id, k.c,
    sum(r.x * pr.p) AS dot, sqrt(sum(r.x * r.x)) AS nx, sqrt(sum(pr.p * pr.p)) AS np,
    sqrt(sum((r.x - pr.p) * (r.x - pr.p))) AS dist, count(pr.p) AS has
  FROM rows r CROSS JOIN classes k LEFT JOIN proto pr ON pr.c = k.c AND pr.i = r.i
  GROUP BY r.pred_id, k.c
)
SELECT pred_id,
  list(CASE WHEN has > 0 AND nx > 0 AND np > 0 THEN dot / (nx * np) END ORDER BY c) AS cosine,
  list(CASE WHEN has > 0 THEN dist END ORDER BY c) AS euclidean
FROM per GROUP BY pred_id
"""


MATH_SQL = """
SELECT pred_id,
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE abs(x) END) AS "abs",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE exp(x) END) AS "exp",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE CASE WHEN x < 0 THEN 'NaN'::DOUBLE WHEN x = 0 THEN '-Infinity'::DOUBLE ELSE ln(x) END END) AS "log",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE CASE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE sqrt(x) END END) AS "sqrt",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE pow(x, 3) END) AS "power",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE tanh(x) END) AS "tanh",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE -ln(1 + exp(-x)) END) AS "log_sigmoid",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE x - tanh(x) END) AS "tanh_shrink",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE x / (1 + abs(x)) END) AS "softsign",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE least(6.0::DOUBLE, greatest(0.0::DOUBLE, x)) END) AS "relu6",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE least(2.0::DOUBLE, greatest(-2.0::DOUBLE, x)) END) AS "clamp",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE CASE WHEN abs(x) > 0.5 THEN x ELSE 0.0 END END) AS "hard_shrink",
  list_transform(scores, lambda x: CASE WHEN isnan(x) THEN x ELSE CASE WHEN x > 0.5 THEN x - 0.5 WHEN x < -0.5 THEN x + 0.5 ELSE 0.0 END END) AS "soft_shrink"
FROM predictions
"""

ASSEMBLE_SQL = """
WITH p AS (SELECT pred_id, scores AS x, list_transform(targets, lambda v: v::DOUBLE) AS t FROM predictions)
SELECT pred_id, [x[10], x[1], x[5], x[5]] AS gathered,
  list_transform(list_filter(list_zip(x, t), lambda z: z[2] = 1), lambda z: z[1]) AS masked,
  flatten(list_transform(list_zip(x, t), lambda z: [z[1], z[2]])) AS stacked,
  x[1:5] AS first_half, x[6:10] AS second_half,
  [x[1], x[6], x[2], x[7], x[3], x[8], x[4], x[9], x[5], x[10]] AS transposed,
  [list_inner_product(x[1:5], x[1:5]), list_inner_product(x[1:5], x[6:10]),
   list_inner_product(x[6:10], x[1:5]), list_inner_product(x[6:10], x[6:10])] AS product,
  [x[1] + 2 * x[2] + 3 * x[3] + 4 * x[4] + 5 * x[5], x[6] + 2 * x[7] + 3 * x[8] + 4 * x[9] + 5 * x[10]] AS projected
FROM p
"""


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def _nan_safe(fn):
    return lambda x: F.when(F.isnan(x), x).otherwise(fn(x))


def activations(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise activation and clipping functions of every score; NaN stays NaN."""
    s = F.col("scores")
    fns = {
        "relu": lambda x: F.greatest(F.lit(0.0), x),
        "leaky": lambda x: F.when(x > 0, x).otherwise(0.01 * x),
        "hardtanh": lambda x: F.least(F.lit(1.0), F.greatest(F.lit(-1.0), x)),
        "threshold": lambda x: F.when(x <= 1e-6, F.lit(0.0)).otherwise(x),
        "sigmoid": A.sigmoid,
        "softplus": lambda x: F.when(x > 20, x).otherwise(F.log1p(F.exp(x))),
        "elu": lambda x: F.when(x > 0, x).otherwise(F.exp(x) - 1.0),
        "square": lambda x: x * x,
    }
    return _predictions(spark, folder).select(
        "pred_id", *[F.transform(s, _nan_safe(fn)).alias(name) for name, fn in fns.items()]
    )


def probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Softmax, log-softmax and softmin per row, computed around the row maximum so that
    large finite scores never overflow; a row with a NaN score gives null arrays."""
    rows = _predictions(spark, folder).select("pred_id", "scores")
    rows = rows.withColumn("_bad", A.has_nan("scores")).withColumn("_neg", F.transform("scores", lambda x: -x))
    rows = M.with_log_partition(rows, "scores", "lse")
    rows = M.with_log_partition(rows, "_neg", "lse_neg")
    ok = ~F.col("_bad")
    return rows.select(
        "pred_id",
        F.when(ok, A.softmax("scores", "lse")).alias("softmax"),
        F.when(ok, A.log_softmax("scores", "lse")).alias("log_softmax"),
        F.when(ok, A.softmax("_neg", "lse_neg")).alias("softmin"),
    )


def normalized_word_vectors(spark: SparkSession, folder: str, p: float = 2.0, eps: float = 1e-10) -> DataFrame:
    """Each word vector divided by (sum |v|^p + eps)^(1/p), kept as 32-bit floats."""
    v = read_table(spark, folder, "word_vectors").select("word", A.as_doubles("vector").alias("v"))
    v = v.withColumn("_n", F.pow(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), p)) + eps, 1.0 / p))
    return v.select("word", F.transform("v", lambda x: x / F.col("_n")).cast("array<float>").alias("normalized"))


def reductions(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, mean, maximum and minimum of each score vector; NaN rows give NaN sums and
    null extremes."""
    rows = _predictions(spark, folder).select("pred_id", "scores").withColumn("_bad", A.has_nan("scores"))
    total = A.array_sum("scores")
    return rows.select(
        "pred_id",
        total.alias("sum"),
        (total / F.size("scores")).alias("mean"),
        F.when(~F.col("_bad"), F.array_max("scores")).alias("max"),
        F.when(~F.col("_bad"), F.array_min("scores")).alias("min"),
    )


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Dot product, Euclidean distance and cosine similarity of neighbouring score vectors."""
    pairs = neighbour_pairs(spark, folder)
    pairs = pairs.withColumn("_na", F.sqrt(A.sum_squares("a"))).withColumn("_nb", F.sqrt(A.sum_squares("b")))
    pairs = pairs.withColumn("dot", A.dot("a", "b"))
    return pairs.select(
        "pred_id", "next_id", "dot",
        F.sqrt(A.squared_distance("a", "b")).alias("distance"),
        F.when((F.col("_na") > 0) & (F.col("_nb") > 0), F.col("dot") / (F.col("_na") * F.col("_nb"))).alias("cosine"),
    )


def _ieee_div(a: Column, b: Column) -> Column:
    """a / b with IEEE results for a zero divisor (NaN, +inf or -inf) instead of an error."""
    below_zero = b.cast("string") == "-0.0"  # comparisons take both zeros for equal
    return F.when(b != 0, a / b).otherwise(
        F.when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when((a > 0) != below_zero, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def pair_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum, difference, product, quotient, max and min of neighbouring score
    vectors, their concatenation, and a mix gated by the sigmoid of a's first score."""
    pairs = neighbour_pairs(spark, folder).withColumn("_g", A.sigmoid(F.col("a")[0]))
    return pairs.select(
        "pred_id",
        F.zip_with("a", "b", lambda x, y: x + y).alias("add"),
        F.zip_with("a", "b", lambda x, y: x - y).alias("sub"),
        F.zip_with("a", "b", lambda x, y: x * y).alias("mul"),
        F.zip_with("a", "b", _ieee_div).alias("div"),
        F.zip_with("a", "b", lambda x, y: F.greatest(x, y)).alias("max"),
        F.zip_with("a", "b", lambda x, y: F.least(x, y)).alias("min"),
        F.concat("a", "b").alias("concat"),
        F.zip_with("a", "b", lambda x, y: F.col("_g") * x + (1.0 - F.col("_g")) * y).alias("mix"),
    )


def scale_shift(spark: SparkSession, folder: str, c=None, a=None, s: float = 2.0, t: float = 1.0) -> DataFrame:
    """Element-wise scale by c, shift by a, and the affine map s*x + t."""
    c = c if c is not None else [float(i) for i in range(1, 11)]
    a = a if a is not None else [-i / 10.0 for i in range(1, 11)]
    rows = _predictions(spark, folder).select("pred_id", "scores")
    return rows.select(
        "pred_id",
        F.zip_with("scores", A.literal_array(c), lambda x, k: x * k).alias("cmul"),
        F.zip_with("scores", A.literal_array(a), lambda x, k: x + k).alias("cadd"),
        F.transform("scores", lambda x: s * x + t).alias("affine"),
    )


def slice_and_pad(spark: SparkSession, folder: str, index: int = 3, offset: int = 3, length: int = 4,
                  pad: int = -2, value: float = 0.0) -> DataFrame:
    """Select one score (negative counts from the end), narrow to a window, pad in front
    (pad < 0) or behind (pad > 0) with a value, and reverse."""
    rows = _predictions(spark, folder).select("pred_id", "scores")
    fill = F.array_repeat(F.lit(float(value)), abs(pad))
    padded = F.concat(fill, F.col("scores")) if pad < 0 else F.concat(F.col("scores"), fill)
    return rows.select(
        "pred_id",
        F.when(F.size("scores") >= abs(index), F.element_at("scores", index)).alias("selected"),
        F.slice("scores", offset, length).alias("narrowed"),
        padded.alias("padded"),
        F.reverse("scores").alias("reversed"),
    )


def prototype_distances(spark: SparkSession, folder: str, n_classes: int = 10, width: int = 10) -> DataFrame:
    """Cosine similarity and Euclidean distance of each score vector to every class
    prototype (the mean score vector of that label). The prototype table holds at most
    n_classes x width values, so it is aggregated first and inlined into the projection."""
    clean = _predictions(spark, folder).select("pred_id", "scores", "label").filter(~A.has_nan("scores"))
    protos = (
        clean.filter(F.col("label").between(1, n_classes))
        .groupBy("label")
        .agg(*[F.avg(F.col("scores")[i]).alias(f"p{i}") for i in range(width)])
        .collect()
    )
    by_label = {r["label"]: [r[f"p{i}"] for i in range(width)] for r in protos}
    rows = clean.withColumn("_nx", F.sqrt(A.sum_squares("scores")))
    cos, dist = [], []
    for c in range(1, n_classes + 1):
        p = by_label.get(c)
        if p is None:
            cos.append(F.lit(None).cast("double"))
            dist.append(F.lit(None).cast("double"))
            continue
        pv = A.literal_array(p)
        norm_p = float(sum(v * v for v in p)) ** 0.5
        d = A.dot("scores", pv)
        cos.append(F.when((F.col("_nx") > 0) & F.lit(norm_p > 0), d / (F.col("_nx") * F.lit(norm_p if norm_p > 0 else 1.0))))
        dist.append(F.sqrt(A.squared_distance("scores", pv)))
    return rows.select("pred_id", F.array(*cos).alias("cosine"), F.array(*dist).alias("euclidean"))


def _log(x: Column) -> Column:
    return F.when(x > 0, F.log(x)).otherwise(F.when(x == 0, F.lit(float("-inf"))).otherwise(F.lit(float("nan"))))


def elementwise_maths(spark: SparkSession, folder: str, power: float = 3.0, scale: float = 1.0, shift: float = 0.0,
                      low: float = -2.0, high: float = 2.0, shrink: float = 0.5) -> DataFrame:
    """Everyday maths on every score; NaN stays NaN."""
    fns = {
        "abs": F.abs, "exp": F.exp, "log": _log, "sqrt": F.sqrt,
        "power": lambda x: F.pow(shift + scale * x, F.lit(power)),
        "tanh": F.tanh,
        "log_sigmoid": lambda x: -A.softplus(-x),
        "tanh_shrink": lambda x: x - F.tanh(x),
        "softsign": lambda x: x / (1.0 + F.abs(x)),
        "relu6": lambda x: F.least(F.lit(6.0), F.greatest(F.lit(0.0), x)),
        "clamp": lambda x: F.least(F.lit(high), F.greatest(F.lit(low), x)),
        "hard_shrink": lambda x: F.when(F.abs(x) > shrink, x).otherwise(0.0),
        "soft_shrink": lambda x: F.when(x > shrink, x - shrink).when(x < -shrink, x + shrink).otherwise(0.0),
    }
    return _predictions(spark, folder).select("pred_id", *[F.transform("scores", _nan_safe(fn)).alias(name) for name, fn in fns.items()])


def assembled(spark: SparkSession, folder: str, positions: tuple[int, ...] = (10, 1, 5, 5), vector: tuple[float, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Scores gathered by position, masked and interleaved with the targets, split in halves, and
    read as a matrix of two rows: transposed, times its transpose, and times a vector."""
    x, t = F.col("scores"), A.as_doubles("targets")
    half = F.floor(F.size(x) / 2).cast("int")
    top, bottom = F.slice(x, F.lit(1), half), F.slice(x, half + 1, half)
    return _predictions(spark, folder).select(
        "pred_id",
        F.array(*[F.get(x, F.lit(p - 1)) for p in positions]).alias("gathered"),
        F.transform(F.filter(F.arrays_zip(x.alias("x"), t.alias("t")), lambda z: z["t"] == 1.0), lambda z: z["x"]).alias("masked"),
        F.flatten(F.zip_with(x, t, lambda a, b: F.array(a, b))).alias("stacked"),
        top.alias("first_half"), bottom.alias("second_half"),
        F.flatten(F.zip_with(top, bottom, lambda a, b: F.array(a, b))).alias("transposed"),
        F.array(A.dot(top, top), A.dot(top, bottom), A.dot(bottom, top), A.dot(bottom, bottom)).alias("product"),
        F.array(A.dot(top, A.literal_array(vector)), A.dot(bottom, A.literal_array(vector))).alias("projected"),
    )
