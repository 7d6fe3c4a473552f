"""Checks and reports over the landed extracts and the export.

Validation and coverage jobs explain what the export drops and why; profile
jobs size and describe what the catalog will hold. All are aggregations that
pre-aggregate map-side; none gathers a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metalog import model
from metalog.functions.types import metadata_type
from metalog.operators import copies
from metalog.operators import objects as obj
from metalog.operators import relations as rel
from metalog.operators.joins import fits_broadcast, join_dimension
from metalog.operators.schemas import scan_schemas
from metalog.sinks import runs
from metalog.sources.extracts import load_extracts, read_table

VALIDATED = [*rel.TRIPLE, "column_name", "ordinal_position", "data_type", "is_nullable"]


def _flag_in(df: DataFrame, dim: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df``'s key occurs in ``dim`` (distinct keys)."""
    marked = dim.select(*on).distinct().select(*on, F.lit(True).alias(flag))
    return join_dimension(df, marked, on, "left").select(
        *[c for c in df.columns], F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def column_verdicts(sources: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each distinct column row (NULLs equal) with its number of copies and first failing check.

    Checks in order: unknown_source, no_relation, null_type, bad_nullable,
    repeated_position; ``reason`` is NULL for a row that passes.
    """
    distinct_rows = copies.count_copies(columns, VALIDATED)
    registered = _flag_in(distinct_rows, sources, ["source_id"], "_registered")
    triples = tables.select(*rel.TRIPLE).distinct().select(*rel.TRIPLE, F.lit(True).alias("_has_relation"))
    with_rel = registered.join(triples, rel.TRIPLE, "left")
    same_position = Window.partitionBy(*rel.TRIPLE, "ordinal_position")
    names_here = F.size(F.collect_set("column_name").over(same_position))
    reason = (
        F.when(~F.col("_registered"), F.lit("unknown_source"))
        .when(F.col("_has_relation").isNull(), F.lit("no_relation"))
        .when(F.col("data_type").isNull(), F.lit("null_type"))
        .when(~F.coalesce(F.col("is_nullable").isin("YES", "NO"), F.lit(False)), F.lit("bad_nullable"))
        .when(names_here > 1, F.lit("repeated_position"))
    )
    return with_rel.select(*VALIDATED, "copies", reason.alias("reason"))


def validate_extracts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Quarantine column rows that break the extract rules; pass the others on unchanged.

    Writes ``quarantine/`` (failing rows with their reason, each copy listed)
    and ``passed/`` (the untouched input rows that pass) as one published run,
    and returns the quarantine read back.
    """
    ext = load_extracts(spark, base_dir)
    root = output_root or runs.job_root(spark, "validate_extracts")
    verdicts = runs.materialize(column_verdicts(ext.sources, ext.tables, ext.columns), "verdicts")
    quarantine = copies.expand_copies(verdicts.where(F.col("reason").isNotNull())).select(
        *rel.TRIPLE, "column_name", "ordinal_position", "reason"
    )
    # Few rows fail, so the large extract is joined with those rather than with all that pass.
    failing = verdicts.where(F.col("reason").isNotNull()).select(*VALIDATED)
    cond = [ext.columns[c].eqNullSafe(failing[c]) for c in VALIDATED]
    passed = ext.columns.join(failing, cond, "left_anti")
    run_id = runs.new_run_id()
    path = runs.run_path(root, run_id)
    quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
    passed.write.mode("errorifexists").parquet(f"{path}/passed")
    runs.publish(spark, root, run_id)
    return spark.read.parquet(f"{path}/quarantine")


def dropped_relations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed relation that yields no catalog entry, with the first reason that applies."""
    ext = load_extracts(spark, base_dir)
    relations = ext.tables.select(*rel.TRIPLE, "table_type").distinct()
    flagged = _flag_in(relations, ext.sources, ["source_id"], "_registered")
    schema_keys = scan_schemas(ext.schemata).select(
        "source_id", F.col("schema_name").alias("table_schema")
    )
    flagged = _flag_in(flagged, schema_keys, ["source_id", "table_schema"], "_user_schema")
    has_columns = ext.columns.select(*rel.TRIPLE).distinct().select(*rel.TRIPLE, F.lit(True).alias("_cols"))
    flagged = flagged.join(has_columns, rel.TRIPLE, "left")
    reason = (
        F.when(~F.col("_registered"), F.lit("unknown_source"))
        .when(~F.col("table_type").isin(*model.TABLE_TYPE_KIND), F.lit("other_type"))
        .when(~F.col("_user_schema"), F.lit("schema_filtered"))
        .when(F.col("_cols").isNull(), F.lit("no_columns"))
    )
    return flagged.select(*rel.TRIPLE, "table_type", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def orphan_extract_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: column rows no relation explains, and rows from unregistered sources."""
    ext = load_extracts(spark, base_dir)
    sets = ext.columns.groupBy(*rel.TRIPLE).agg(
        F.collect_set(F.struct("column_name", "ordinal_position")).alias("cols")
    )
    orphans = sets.join(ext.tables.select(*rel.TRIPLE).distinct(), rel.TRIPLE, "left_anti")
    per_source = orphans.groupBy("source_id").agg(
        F.sum(F.size("cols")).cast("bigint").alias("orphan_columns"),
        F.count(F.lit(1)).alias("orphan_relations"),
    )
    rows = (
        ext.schemata.groupBy("source_id").count()
        .unionByName(ext.tables.groupBy("source_id").count())
        .unionByName(ext.columns.groupBy("source_id").count())
        .groupBy("source_id").agg(F.sum("count").alias("_rows"))
    )
    rows = _flag_in(rows, ext.sources, ["source_id"], "registered")
    out = rows.join(per_source, "source_id", "left").select(
        "source_id",
        "registered",
        F.coalesce("orphan_columns", F.lit(0)).cast("bigint").alias("orphan_columns"),
        F.coalesce("orphan_relations", F.lit(0)).cast("bigint").alias("orphan_relations"),
        F.when(F.col("registered"), F.lit(0)).otherwise(F.col("_rows")).cast("bigint").alias(
            "unregistered_rows"
        ),
    )
    return out.where(
        (F.col("orphan_columns") > 0) | (F.col("orphan_relations") > 0) | (F.col("unregistered_rows") > 0)
    )


def _relation_rows(spark: SparkSession, base_dir: str, profile=model.COMPAT) -> DataFrame:
    """Table and view objects with their resource name and fields."""
    ext = load_extracts(spark, base_dir)
    rels = obj.catalog_objects(ext, profile, kinds=("table", "view"))
    return obj.with_identifiers(rels, profile)


def _fields(spark: SparkSession, base_dir: str) -> DataFrame:
    rels = _relation_rows(spark, base_dir)
    return rels.select(
        "source_id", "name", "kind", F.posexplode("fields").alias("pos", "f")
    )


def unclassified_type_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type names exported as OTHER, with how often, and their class under the corrected list."""
    fields = _fields(spark, base_dir).where(F.col("f.metadataType") == "OTHER")
    grouped = fields.groupBy(F.col("f.dataType").alias("data_type")).agg(
        F.count(F.lit(1)).alias("fields"), F.countDistinct("name").alias("relations")
    )
    return grouped.select(
        "data_type", "fields", "relations",
        metadata_type(F.col("data_type"), model.CORRECTED).alias("corrected_class"),
    )


def type_class_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported fields per database and metadata class, with each class's share."""
    fields = _fields(spark, base_dir)
    counts = fields.groupBy("source_id", F.col("f.metadataType").alias("metadata_type")).agg(
        F.count(F.lit(1)).alias("fields")
    )
    per_source = Window.partitionBy("source_id")
    return counts.select(
        "source_id", "metadata_type", "fields",
        (F.col("fields") / F.sum("fields").over(per_source)).alias("share"),
    )


def exploded_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field of every exported table and view: a column index of the catalog."""
    return _fields(spark, base_dir).select(
        "name",
        "kind",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("field_name"),
        F.col("f.mode").alias("mode"),
        F.col("f.dataType").alias("data_type"),
        F.col("f.metadataType").alias("metadata_type"),
    )


def database_inventory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registered database's footprint: schemas, tables, views and fields exported."""
    ext = load_extracts(spark, base_dir)
    objs = obj.catalog_objects(ext, model.COMPAT, kinds=("schema", "table", "view"))
    kind = F.col("kind")
    per_source = objs.groupBy("source_id").agg(
        F.count(F.when(kind == "schema", 1)).alias("schemas"),
        F.count(F.when(kind == "table", 1)).alias("tables"),
        F.count(F.when(kind == "view", 1)).alias("views"),
        F.sum(F.when(kind != "schema", F.size("fields")).otherwise(0)).cast("bigint").alias("fields"),
    )
    zero = F.lit(0).cast("bigint")
    out = ext.sources.select("source_id", "host", "database").join(per_source, "source_id", "left")
    return out.select(
        "source_id", "host", "database",
        *[F.coalesce(c, zero).alias(c) for c in ("schemas", "tables", "views", "fields")],
    ).select(
        "*", (F.lit(1) + F.col("schemas") + F.col("tables") + F.col("views")).cast("bigint").alias("items")
    )


def _widths(spark: SparkSession, base_dir: str) -> DataFrame:
    rels = obj.catalog_objects(load_extracts(spark, base_dir), model.COMPAT, kinds=("table", "view"))
    return rels.select("source_id", F.size("fields").alias("width"))


def relation_width_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact fields-per-relation statistics per database; the median is the lower median.

    The exact median is taken from a (source, width) histogram, which has at
    most 1,600 rows per source, so no source's relations are gathered in one place.
    """
    hist = _widths(spark, base_dir).groupBy("source_id", "width").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("source_id").orderBy("width").rowsBetween(Window.unboundedPreceding, 0)
    per_source = Window.partitionBy("source_id")
    cum = hist.select(
        "*",
        F.sum("n").over(ordered).alias("_cum"),
        F.sum("n").over(per_source).alias("_total"),
    )
    median = cum.where(F.col("_cum") >= F.ceil(F.col("_total") / 2)).groupBy("source_id").agg(
        F.min("width").alias("median_width")
    )
    stats = hist.groupBy("source_id").agg(
        F.sum("n").alias("relations"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        (F.sum(F.col("n") * F.col("width")) / F.sum("n")).alias("avg_width"),
    )
    return stats.join(median, "source_id").select(
        "source_id",
        F.col("relations").cast("bigint").alias("relations"),
        F.col("min_width").cast("int").alias("min_width"),
        F.col("max_width").cast("int").alias("max_width"),
        F.col("avg_width").cast("double").alias("avg_width"),
        F.col("median_width").cast("int").alias("median_width"),
    )


def source_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered database: which extracts arrived, capture and landing times, worst delay."""
    ext = load_extracts(spark, base_dir)
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("captured_at")) / F.lit(1_000_000))

    def summary(df: DataFrame, flag: str) -> DataFrame:
        return df.groupBy("source_id").agg(
            F.lit(True).alias(flag),
            F.min("captured_at").alias("_first"),
            F.max("captured_at").alias("_last"),
            F.max("landed_at").alias("_landed"),
            F.max(delay).alias("_delay"),
        )

    parts = [
        summary(ext.schemata, "has_schemata"),
        summary(ext.tables, "has_tables"),
        summary(ext.columns, "has_columns"),
    ]
    combined = (
        parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    )
    per_source = combined.groupBy("source_id").agg(
        F.max("has_schemata").alias("has_schemata"),
        F.max("has_tables").alias("has_tables"),
        F.max("has_columns").alias("has_columns"),
        F.min("_first").alias("first_captured"),
        F.max("_last").alias("last_captured"),
        F.max("_landed").alias("last_landed"),
        F.max("_delay").cast("bigint").alias("max_delay_seconds"),
    )
    out = ext.sources.select("source_id").join(per_source, "source_id", "left")
    return out.select(
        "source_id",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_schemata", "has_tables", "has_columns")],
        "first_captured", "last_captured", "last_landed", "max_delay_seconds",
    )


def duplicate_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource names the export produces more than once, with the raw names behind them."""
    objs = obj.with_identifiers(obj.catalog_objects(load_extracts(spark, base_dir)))
    raw = F.when(F.col("kind") == "schema", F.col("schema_name")).when(
        F.col("kind").isin("table", "view"), F.col("table_name")
    )
    grouped = objs.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.array_sort(F.collect_set(raw)).alias("raw_names"),
    )
    return grouped.where(F.col("n") >= 2)


def compat_corrected_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items the corrected profile adds, removes or changes, by (name, kind)."""
    ext = load_extracts(spark, base_dir)

    def unique_rows(profile: model.Profile) -> DataFrame:
        rows = obj.with_identifiers(obj.catalog_objects(ext, profile), profile)
        once = Window.partitionBy("name")
        return rows.select("name", "kind", "parent_entry", "fields", F.count(F.lit(1)).over(once).alias("_n")).where(
            "_n = 1"
        ).drop("_n")

    old = unique_rows(model.COMPAT).select(
        "name", "kind", F.col("parent_entry").alias("p_old"), F.col("fields").alias("f_old"), F.lit(True).alias("_o")
    )
    new = unique_rows(model.CORRECTED).select(
        "name", "kind", F.col("parent_entry").alias("p_new"), F.col("fields").alias("f_new"), F.lit(True).alias("_c")
    )
    j = old.join(new, ["name", "kind"], "full_outer")
    parent_diff = ~F.col("p_old").eqNullSafe(F.col("p_new"))
    fields_diff = ~F.col("f_old").eqNullSafe(F.col("f_new"))
    what = F.array_compact(
        F.array(F.when(fields_diff, F.lit("fields")), F.when(parent_diff, F.lit("parent_entry")))
    )
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_c").isNull(), F.lit("removed"))
        .when(parent_diff | fields_diff, F.lit("changed"))
    )
    return j.select(
        "name", "kind", change.alias("change"),
        F.when(change == "changed", what).otherwise(F.array().cast("array<string>")).alias("what"),
    ).where(F.col("change").isNotNull())


def ancestor_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported item's ancestors, nearest first, found by following parent links.

    Each step is one equi-join of the walkers' current names against a
    name-to-parent table (the smallest parent where a name repeats). The walk
    ends at '' or, as dangling, at a name that no row holds or that was passed
    before, so it ends for every row however deep the hierarchy is.
    """
    objs = obj.with_identifiers(obj.catalog_objects(load_extracts(spark, base_dir)))
    objs = runs.materialize(objs.select("name", "kind", "parent_entry"), "objects")
    parents = objs.groupBy(F.col("name").alias("_at")).agg(F.min("parent_entry").alias("_up"))
    walk = objs.select(
        F.monotonically_increasing_id().alias("_row"),
        "name", "kind",
        F.array().cast("array<string>").alias("ancestors"),
        F.col("parent_entry").alias("_at"),
        F.lit(False).alias("dangling"),
    )
    walk = runs.materialize(walk, "walk")
    done = walk.where("_at = ''")
    active = walk.where("_at <> ''")
    # Many walkers share one parent (every table of a schema), so the parent table is
    # broadcast when its size is proven small; otherwise adaptive execution splits the hot key.
    parents_small = fits_broadcast(parents)
    while not active.isEmpty():
        stepped = join_dimension(active, parents, "_at", "left", small=parents_small)
        stepped = stepped.withColumn("_up", F.when(~F.array_contains("ancestors", F.col("_at")), F.col("_up")))
        finished_missing = stepped.where(F.col("_up").isNull()).select(
            "_row", "name", "kind", "ancestors", "_at", F.lit(True).alias("dangling")
        )
        moved = stepped.where(F.col("_up").isNotNull()).select(
            "_row", "name", "kind",
            F.concat("ancestors", F.array("_at")).alias("ancestors"),
            F.col("_up").alias("_at"),
            "dangling",
        )
        moved = runs.materialize(moved, "walk")
        done = done.unionByName(finished_missing).unionByName(moved.where("_at = ''"))
        active = moved.where("_at <> ''")
    return done.select(
        "name", "kind", "ancestors", F.size("ancestors").alias("depth"), "dangling"
    )


def relations_landed_since(spark: SparkSession, base_dir: str, since: str | None = None) -> DataFrame:
    """Tables and views touched by extract rows that landed after ``since``.

    ``since`` defaults to the end of the capture window (the latest
    ``captured_at`` of the extracts), which picks out the late arrivals. The
    ``landed_at`` filter reaches the Parquet scans.
    """
    ext = load_extracts(spark, base_dir)
    if since is None:
        # Carried as epoch microseconds: no time-zone conversion on the way through the driver.
        micros = ext.columns.agg(F.max(F.unix_micros("captured_at"))).first()[0]
        bound: Column = F.timestamp_micros(F.lit(micros))
    else:
        bound = F.to_timestamp(F.lit(since))
    late = (
        ext.tables.where(F.col("landed_at") > bound).select(*rel.TRIPLE, "landed_at")
        .unionByName(ext.columns.where(F.col("landed_at") > bound).select(*rel.TRIPLE, "landed_at"))
        .groupBy(*rel.TRIPLE).agg(F.max("landed_at").alias("last_landed"))
    )
    rels = obj.with_identifiers(obj.catalog_objects(ext, model.COMPAT, kinds=("table", "view")))
    rels = rels.select(
        "source_id", F.col("schema_name").alias("table_schema"), "table_name", "kind", "name"
    )
    return rels.join(late, rel.TRIPLE).select(
        "source_id", F.col("table_schema").alias("schema_name"), "table_name", "kind", "name", "last_landed"
    )


def approx_distinct_column_names(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per database, a HyperLogLog estimate of distinct field names (1% standard error)."""
    rels = obj.catalog_objects(load_extracts(spark, base_dir), model.COMPAT, kinds=("table", "view"))
    relations = rels.groupBy("source_id").agg(F.count(F.lit(1)).alias("relations"))
    names = rels.select("source_id", F.explode("fields.name").alias("field_name"))
    estimate = names.groupBy("source_id").agg(
        F.approx_count_distinct("field_name", rsd).cast("double").alias("estimate")
    )
    return relations.join(estimate, "source_id")


def approx_relation_width_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per database, approximate p50, p90 and p99 of fields per relation."""
    widths = _widths(spark, base_dir)
    q = F.percentile_approx("width", [0.5, 0.9, 0.99], accuracy)
    agg = widths.groupBy("source_id").agg(F.count(F.lit(1)).alias("relations"), q.alias("_q"))
    return agg.select(
        "source_id", "relations",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_frequent_type_names(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Type names holding at least ``support`` of all column rows, with their counts.

    Counts are exact: the per-name aggregation combines map-side, so only one
    row per type name per task is shuffled. Names are reported from 3/4 of
    the support upward, inside the band the report allows.
    """
    columns = read_table(spark, base_dir, "info_columns")
    total = columns.count()
    counts = columns.groupBy("data_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(
        F.col("data_type").isNotNull() & (F.col("n") >= F.lit(total * support * 0.75))
    ).select("data_type", F.col("n").cast("double").alias("est_count"))


def landing_dedup(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge the landed extracts into three curated current tables; return the curated columns.

    Each curated table lives under ``{root}/{table}`` as published versions;
    a caller that names a root merges into the tables that earlier calls left
    there. Without one each call starts afresh, in a folder of its own.
    """
    from metalog.operators.curate import CURATED_KEYS, merge_landed

    root = output_root or f"{runs.job_root(spark, 'landing_dedup')}/{runs.new_run_id()}"
    result = None
    for table, keys in CURATED_KEYS.items():
        table_root = f"{root}/{table}"
        previous = runs.latest_run(spark, table_root)
        current = spark.read.parquet(previous) if previous else None
        merged = merge_landed(current, read_table(spark, base_dir, table), keys)
        path = runs.write_run(merged, table_root, "parquet")
        if table == "info_columns":
            result = spark.read.parquet(path).drop("last_landed_at", "landings")
    return result


def stale_sources_report(spark: SparkSession, base_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    """Registered databases that lack an extract or whose oldest extract lags the newest capture of all.

    A FULL sync deletes the entries of a database whose extracts did not
    arrive. Each of the three extracts is judged by itself: ``last_captured`` is
    the latest capture of the one that is furthest behind, null if any has no rows.
    A source without it, or more than ``max_age_hours`` behind, is ``stale``.
    """
    ext = load_extracts(spark, base_dir)
    tagged = [t.select("source_id", "captured_at", F.lit(i).alias("extract")) for i, t in enumerate((ext.schemata, ext.tables, ext.columns))]
    captured = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    per_extract = captured.groupBy("source_id", "extract").agg(F.max("captured_at").alias("latest"))
    per_source = per_extract.groupBy("source_id").agg(F.when(F.count("latest") == len(tagged), F.min("latest")).alias("last_captured"))
    newest = captured.agg(F.max(F.unix_micros("captured_at"))).first()[0]
    behind = (F.lit(newest) - F.unix_micros("last_captured")) / F.lit(3_600_000_000.0)
    out = ext.sources.select("source_id", "host", "database").join(per_source, "source_id", "left")
    return out.select(
        "source_id", "host", "database", "last_captured",
        behind.cast("double").alias("hours_behind"),
        F.coalesce(behind > F.lit(max_age_hours), F.lit(True)).alias("stale"),
    )
