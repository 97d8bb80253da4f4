"""Stored snowflake to enriched measurements, cohorts and their summaries.

Places and labels are small tables: they are joined with each other first, so a
measurement takes part in two joins only, one with its place and one with its
child.  The place table is broadcast after a row-count check; children grow with
the measurements and are joined by shuffle (adaptive execution may still
broadcast them when they turn out few).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crecer import config
from crecer.functions import age_band, months_elapsed, prefix_key, truncate_to_int
from crecer.operators.ordering import broadcast_if_small


def places(tables: dict[str, DataFrame]) -> DataFrame:
    """Parishes with the canton and province they lie in (null where unknown)."""
    provinces = tables[config.PROVINCES].select(
        F.col("_id").alias("provincia_id"), F.col("nombre").alias("nombre_provincia")
    )
    cantons = tables[config.CANTONS].select(
        F.col("_id").alias("canton_id"), F.col("nombre").alias("nombre_canton"), F.col("provincia_id").alias("of_province")
    )
    parishes = tables[config.PARISHES].select(
        F.col("_id").alias("parroquia_id"), F.col("nombre").alias("nombre_parroquia"), F.col("canton_id").alias("of_canton")
    )
    cantons = cantons.join(broadcast_if_small(provinces), F.col("of_province") == F.col("provincia_id"), "left")
    return parishes.join(broadcast_if_small(cantons), F.col("of_canton") == F.col("canton_id"), "left").drop(
        "of_canton", "of_province"
    )


def labelled_children(tables: dict[str, DataFrame]) -> DataFrame:
    """Children with the names of their age band and level."""
    bands = tables[config.AGE_BANDS].select(
        F.col("_id").alias("idintervalo"), F.col("nombre").alias("nombre_intervalo_edad")
    )
    levels = tables[config.LEVELS].select(
        F.col("_id").alias("idnivel"),
        F.col("simbolo").alias("simbolo_nivel_desnutricion"),
        F.col("descripcion").alias("descripcion_nivel_desnutricion"),
    )
    children = tables[config.CHILDREN].select(
        F.col("_id").alias("child"),
        "sexo",
        F.col("fecha_nacimiento").alias("fecha_nacimiento_nino"),
        F.col("idintervalo").alias("in_band"),
        F.col("idnivel").alias("at_level"),
    )
    banded = children.join(broadcast_if_small(bands), F.col("in_band") == F.col("idintervalo"), "left")
    return banded.join(broadcast_if_small(levels), F.col("at_level") == F.col("idnivel"), "left")


def enrich(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per measurement with its place, child, band and level attached.

    ``tables`` are the report's declared views (see ``Tables.declared``).
    Ids and names come from the matched dimension row, so an orphan key gives
    nulls; ``centro_id`` is the fact's own value as text.  The measurement's
    own age group uses the catch-all band (a null age lands in the last band).
    """
    measurements = tables[config.MEASUREMENTS].withColumnRenamed("parroquia_id", "in_parish")
    # Children first: their join shuffles the measurements, so the names of places come after it.
    joined = measurements.join(labelled_children(tables), F.col("nino_id") == F.col("child"), "left").join(
        broadcast_if_small(places(tables)), F.col("in_parish") == F.col("parroquia_id"), "left"
    )
    values = {
        "edad_meses": truncate_to_int("edad_meses"),
        "centro_id": F.col("centro_id").cast("string"),
        "INTERVALO_EDAD_GRUPO": age_band(
            truncate_to_int("edad_meses"), null_label=config.AGE_BAND_LABELS[-1]
        ),
        "edad_meses_calculada": months_elapsed("fecha", "fecha_nacimiento_nino"),
    }
    return joined.withColumns(values).select(*config.ENRICHED_COLUMNS)


def _detail() -> F.Column:
    return F.struct(*[F.col(c) for c in config.DETAIL_FIELDS])


def cohort_table(enriched: DataFrame) -> DataFrame:
    """One row per cohort: distinct children and the sorted measurement list.

    The distinct count is taken from the collected list itself, so the
    grouping needs a single shuffle (a separate ``count_distinct`` would add a
    second one).  Lists are sorted by their fields, nulls first, so the result
    does not depend on partitioning.
    """
    grouped = enriched.groupBy(*config.COHORT_KEYS).agg(
        F.sort_array(F.collect_list(_detail())).alias("MEDICIONES_DETALLE")
    )
    children = F.size(
        F.array_distinct(
            F.filter(F.transform("MEDICIONES_DETALLE", lambda d: d["nino_id"]), lambda x: x.isNotNull())
        )
    ).cast("bigint")
    return grouped.select(
        *config.COHORT_KEYS, children.alias("total_ninos_unicos"), "MEDICIONES_DETALLE"
    )


def cohort_counts(enriched: DataFrame) -> DataFrame:
    """Distinct children and measurements per cohort, without building lists.

    Pre-aggregating on (cohort, child) first bounds what any cohort sends
    through the shuffle by its number of distinct children.
    """
    per_child = enriched.groupBy(*config.COHORT_KEYS, "nino_id").agg(F.count("*").alias("n"))
    return per_child.groupBy(*config.COHORT_KEYS).agg(
        F.count("nino_id").cast("bigint").alias("total_ninos_unicos"),
        F.sum("n").cast("bigint").alias("measurements"),
    )


def approx_cohort_counts(enriched: DataFrame, bits: int = 14) -> DataFrame:
    """Cohort sizes with a HyperLogLog estimate of distinct children (one pass).

    A sketch starts as a short list, so the many small cohorts stay small in
    the shuffle; at most ``2 ** bits`` registers hold a large one (error 0.7 %).
    """
    return enriched.groupBy(*config.COHORT_KEYS).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("nino_id", F.lit(bits))), F.lit(0)).cast("bigint").alias("approx_children"),
        F.count("*").cast("bigint").alias("measurements"),
    )


def cohort_count(cohorts: DataFrame) -> DataFrame:
    return cohorts.agg(F.count("*").cast("bigint").alias("cohorts"))


def cohort_sizes(table: DataFrame) -> DataFrame:
    """Keys and number of measurements of each cohort in a written cohort table."""
    return table.select(*config.COHORT_KEYS, F.size("MEDICIONES_DETALLE").alias("measurements"))


def avg_cohort_size(cohorts: DataFrame) -> DataFrame:
    """Mean number of measurements per cohort, from ``cohort_counts`` or ``cohort_sizes``."""
    return cohorts.agg(F.avg("measurements").cast("double").alias("promedio_mediciones_por_grupo"))


def cohorts_by_level(cohorts: DataFrame) -> DataFrame:
    """Cohorts (not children) per level."""
    return cohorts.groupBy("idnivel", "descripcion_nivel_desnutricion").agg(
        F.count("*").cast("bigint").alias("count")
    )


def cohorts_by_sex(cohorts: DataFrame) -> DataFrame:
    """Cohorts (not children) per sex, as stored."""
    return cohorts.groupBy("sexo").agg(F.count("*").cast("bigint").alias("count"))


def ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The top ``k`` are taken first (each partition keeps at most ``k`` rows
    before anything moves), so the numbering window sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_levels(by_level: DataFrame, k: int = 5) -> DataFrame:
    order = [
        F.col("count").desc(),
        F.col("idnivel").asc_nulls_last(),
        F.col("descripcion_nivel_desnutricion").asc_nulls_last(),
    ]
    return ranked(by_level, order, k).select("rank", "idnivel", "descripcion_nivel_desnutricion", "count")


def ranked_sexes(by_sex: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("count").desc(), F.col("sexo").asc_nulls_last()]
    return ranked(by_sex, order, k).select("rank", "sexo", "count")


def cohort_preview(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` cohorts by their keys, nulls last; only their lists are built."""
    order = [F.col(c).asc_nulls_last() for c in config.COHORT_KEYS]
    first = enriched.select(*config.COHORT_KEYS).distinct().orderBy(*order).limit(n)
    same = None
    for c in config.COHORT_KEYS:
        eq = F.col(f"e.{c}").eqNullSafe(F.col(f"f.{c}"))
        same = eq if same is None else same & eq
    rows = enriched.alias("e").join(F.broadcast(first).alias("f"), same, "left_semi")
    return cohort_table(rows).orderBy(*order)


def flatten_details(enriched: DataFrame) -> DataFrame:
    """Measurements by cohort with their 1-based position in the cohort's sorted list.

    The window sorts and can spill, so no list is held in memory.
    """
    position = F.row_number().over(Window.partitionBy(*config.COHORT_KEYS).orderBy(_detail()))
    return enriched.withColumn("pos", position.cast("int")).select(
        *config.COHORT_KEYS, "pos", *config.DETAIL_FIELDS
    )


def multi_cohort_children(enriched: DataFrame) -> DataFrame:
    """Children listed in two or more cohorts.

    Counted from the enriched rows (one per list element), grouping on
    (child, cohort) first so no list is materialized.
    """
    per_cohort = enriched.where(F.col("nino_id").isNotNull()).groupBy(
        "nino_id", *config.COHORT_KEYS
    ).agg(F.count("*").alias("n"))
    return (
        per_cohort.groupBy("nino_id")
        .agg(F.count("*").cast("bigint").alias("cohorts"), F.sum("n").cast("bigint").alias("measurements"))
        .where(F.col("cohorts") >= 2)
    )


def age_band_disagreement(enriched: DataFrame) -> DataFrame:
    """Child's stored band against the measurement's own age group."""
    counts = enriched.groupBy("idintervalo", "INTERVALO_EDAD_GRUPO").agg(
        F.count("*").cast("bigint").alias("measurements")
    )
    agrees = F.coalesce(F.col("idintervalo") == prefix_key("INTERVALO_EDAD_GRUPO"), F.lit(False))
    return counts.withColumn("agrees", agrees)


def level_counts_by_province(enriched: DataFrame) -> DataFrame:
    keys = ["provincia_id", "nombre_provincia", "idnivel", "descripcion_nivel_desnutricion"]
    per_child = enriched.groupBy(*keys, "nino_id").agg(F.count("*").alias("n"))
    return per_child.groupBy(*keys).agg(
        F.count("nino_id").cast("bigint").alias("children"),
        F.sum("n").cast("bigint").alias("measurements"),
    )


def measurements_per_centre(measurements: DataFrame, centres: DataFrame) -> DataFrame:
    """Measurements, distinct children and share of all measurements per centre.

    The grand total is one number, taken with a separate count.
    """
    total = measurements.count()
    per_child = measurements.groupBy("centro_id", "nino_id").agg(F.count("*").alias("n"))
    per_centre = per_child.groupBy("centro_id").agg(
        F.sum("n").cast("bigint").alias("measurements"),
        F.count("nino_id").cast("bigint").alias("children"),
    )
    names = centres.groupBy(F.col("_id").alias("centro_id")).agg(F.max("nombre").alias("nombre"))
    share = F.col("measurements") / F.lit(total) if total else F.lit(None)
    return per_centre.join(names, "centro_id", "left").select(
        F.col("centro_id").cast("bigint").alias("centro_id"),
        "nombre",
        "measurements",
        "children",
        share.cast("double").alias("share"),
    )
