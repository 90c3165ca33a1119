"""Relational building blocks with the missing-value rules the analyses need.

Four NULL rules coexist and are kept apart on purpose:

* comparisons drop rows whose predicate is unknown (plain ``filter``);
* negated list membership keeps NULL rows (``not_in``);
* lookup joins match NULL keys to NULL keys (``lookup``);
* strict sums turn NULL when any input is NULL, while means skip NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    A broadcast hash join on a constant key: the large side keeps its
    partitioning and no all-pairs product is planned.
    """
    key = "__attach_key"
    small = F.broadcast(one_row.limit(1).withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(small, key).drop(key)


def not_in(c: Column, values: Sequence) -> Column:
    """Keep-predicate for 'not in list' that keeps NULL values."""
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def in_or_null(c: Column, values: Sequence) -> Column:
    """'In list or unknown', e.g. 'visa required or no rule'."""
    return c.isin(list(values)) | c.isNull()


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column, or in ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    take: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Left join that adds ``take`` columns of ``right`` to ``left``.

    ``on`` maps left key -> right key; keys match NULL to NULL, and a right
    side with repeated keys multiplies left rows (as a relational join does).
    """
    renames = dict(take) if isinstance(take, Mapping) else {c: c for c in take}
    key_alias = {rk: f"__k{i}" for i, rk in enumerate(on.values())}
    r = right.select(
        *[F.col(rk).alias(key_alias[rk]) for rk in on.values()],
        *[F.col(src).alias(dst) for src, dst in renames.items()],
    )
    cond = None
    for lk, rk in on.items():
        term = left[lk].eqNullSafe(r[key_alias[rk]])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, "left")
    return out.drop(*key_alias.values())


def keep_members(df: DataFrame, col: str, members: DataFrame, member_col: str = "iso3_state") -> DataFrame:
    """Rows whose ``col`` is one of the non-NULL member codes (semi-join)."""
    m = members.select(F.col(member_col).alias("__m")).where(F.col("__m").isNotNull()).distinct()
    return df.join(m, df[col] == m["__m"], "left_semi")


def drop_members(df: DataFrame, col: str, members: DataFrame, member_col: str = "iso3_state") -> DataFrame:
    """Rows whose ``col`` is not a member; NULL keys survive (anti-join, not NOT IN)."""
    m = members.select(F.col(member_col).alias("__m")).where(F.col("__m").isNotNull()).distinct()
    return df.join(m, df[col] == m["__m"], "left_anti")


def flag_members(df: DataFrame, col: str, members: DataFrame, flag: str, member_col: str = "iso3_state") -> DataFrame:
    """Add boolean ``flag``: is ``col`` a non-NULL member code."""
    m = (
        members.select(F.col(member_col).alias("__m")).where(F.col("__m").isNotNull()).distinct()
        .withColumn("__hit", F.lit(True))
    )
    out = df.join(m, df[col] == m["__m"], "left")
    return out.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__m", "__hit")


def recode_members(
    df: DataFrame, cols: Sequence[str], members: DataFrame, label: str, member_col: str = "iso3_state"
) -> DataFrame:
    """Replace member codes by the bloc ``label`` in each of ``cols``."""
    out = df
    for c in cols:
        flag = f"__is_member_{c}"
        out = flag_members(out, c, members, flag, member_col)
        out = out.withColumn(c, F.when(F.col(flag), F.lit(label)).otherwise(F.col(c))).drop(flag)
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole first row of each key by ``order`` (ascending), NULL keys grouped.

    An aggregate (``min_by`` over a struct) rather than a window: partial
    aggregation runs before the shuffle, so a hot key is reduced map-side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("__row")
    )
    return packed.select(*keys, *[F.col("__row")[c].alias(c) for c in rest]).select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole last row of each key by ``order`` (ascending), NULL keys grouped."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("__row")
    )
    return packed.select(*keys, *[F.col("__row")[c].alias(c) for c in rest]).select(*df.columns)


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (aggregate expression)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Frequency table; NULL is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def patch_by_key(df: DataFrame, patches: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` on rows whose ``keys`` equal a patch row; never adds rows.

    Patch keys must be unique; a duplicated patch key raises at run time.
    Patches are few and go to every task, so the rows of ``df`` stay where they are.
    """
    p = patches.select(
        *[F.col(k).alias(f"__pk_{k}") for k in keys],
        *[F.col(c).alias(f"__pv_{c}") for c in cols],
    )
    dup = p.groupBy(*[f"__pk_{k}" for k in keys]).count().where("count > 1")
    p = p.join(dup, [f"__pk_{k}" for k in keys], "left_anti").unionByName(
        dup.select(*[f"__pk_{k}" for k in keys]).withColumns(
            {f"__pv_{c}": F.raise_error(F.lit("duplicate patch key")).cast(patches.schema[c].dataType) for c in cols}
        )
    )
    p = p.withColumn("__hit", F.lit(True))
    cond = None
    for k in keys:
        term = df[k] == p[f"__pk_{k}"]
        cond = term if cond is None else cond & term
    out = df.join(F.broadcast(p), cond, "left")
    out = out.withColumns({c: F.when(F.col("__hit"), F.col(f"__pv_{c}")).otherwise(F.col(c)) for c in cols})
    return out.select(*df.columns)


def literal_table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small DataFrame of fixed values (patches, overrides)."""
    return spark.createDataFrame(list(rows), schema)


def required_letters(pattern: str | Column) -> Column:
    """Three-letter strings of which every match of a regular expression holds at least one, in lower case.

    They come from the plain letters of each alternative, outside groups and
    classes.  A pattern that has no such letters, or a construct that this
    simple reading does not cover, gives an empty string.
    """
    rx = F.col(pattern) if isinstance(pattern, str) else pattern
    plain = F.regexp_replace(rx, r"\\.", " ")
    plain = F.regexp_replace(plain, r"\[[^\]]*\]", " ")
    for _ in range(3):
        plain = F.regexp_replace(plain, r"\([^()]*\)", " ")
    plain = F.regexp_replace(F.lower(plain), r".[?*{]", " ")
    keys = F.transform(F.split(plain, r"\|"), lambda part: F.regexp_extract(part, r"[a-z]{3}", 0))
    unclear = rx.rlike(r"\\[0-9A-Zcekpux]|\(\?[a-zA-Z]") | plain.rlike(r"[\[\]()]") | F.array_contains(keys, "")
    return F.when(unclear, F.array(F.lit(""))).otherwise(F.array_distinct(keys))


def resolve_names(
    df: DataFrame,
    name_col: str,
    dictionary: DataFrame,
    out_col: str,
    overrides: Sequence[tuple[str, str]] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Free-text country names to codes by case-insensitive, unanchored regex.

    Exactly one matching pattern gives its code; none or several give NULL.
    Exact ``overrides`` (name -> code) win.  Only the distinct names are
    matched, each with the patterns whose required letters it holds; the
    result is joined back on the name.
    """
    names = df.select(F.col(name_col).alias("__name")).where(F.col("__name").isNotNull()).distinct()
    patterns = (
        dictionary.where(F.col("name_regex").isNotNull())
        .select(F.monotonically_increasing_id().alias("__id"), F.col("iso3c").alias("__code"), F.col("name_regex").alias("__rx"))
        .withColumn("__letters", F.explode(required_letters("__rx")))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("__name") - 2, F.lit(1)))
    letters = F.array_distinct(F.array_append(F.transform(starts, lambda i: F.lower(F.substr("__name", i, F.lit(3)))), F.lit("")))
    hits = names.withColumn("__letters", F.explode(letters)).join(patterns, "__letters").where("__name rlike concat('(?i)', __rx)")
    hits = hits.select("__name", "__id", "__code").distinct()
    matched = hits.groupBy("__name").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__code").alias("__only")
    )
    resolved = names.join(matched, "__name", "left").select(
        "__name",
        F.coalesce(F.col("__n"), F.lit(0)).cast("int").alias("__n"),
        F.when(F.col("__n") == 1, F.col("__only")).alias("__code"),
    )
    if overrides:
        ov = F.create_map(*[F.lit(v) for pair in overrides for v in pair])
        resolved = resolved.withColumn("__code", F.coalesce(F.try_element_at(ov, F.col("__name")), F.col("__code")))
    out = df.join(resolved, df[name_col] == resolved["__name"], "left").withColumnRenamed("__code", out_col)
    if count_col:
        out = out.withColumnRenamed("__n", count_col)
    else:
        out = out.drop("__n")
    return out.drop("__name")


def convert_codes(
    df: DataFrame,
    col: str,
    dictionary: DataFrame,
    src: str,
    dst: str,
    out_col: str,
    overrides: Sequence[tuple] = (),
) -> DataFrame:
    """Exact code lookup (e.g. ISO3 -> region) where ``overrides`` win; a miss is NULL."""
    out = lookup(df, dictionary.select(src, dst), {col: src}, {dst: "__looked_up"})
    if overrides:
        ov = F.create_map(*[F.lit(v) for pair in overrides for v in pair])
        val = F.coalesce(F.try_element_at(ov, F.col(col)), F.col("__looked_up"))
    else:
        val = F.col("__looked_up")
    return out.withColumn(out_col, val).drop("__looked_up")
