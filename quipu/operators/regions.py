"""External factors: case intensity and temperature anomaly per region.

Case reports are first reduced per raw location text (combined map-side, so
a location holding half of all cases costs one partial count per task);
only the reduced table meets the fixed 25-row region dimension, through a
broadcast nested-loop join on text containment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.functions.columns import half_even, half_up, strip_ws
from quipu.session import maybe_broadcast, require_small

CASES_FOR_FULL_INTENSITY = 100_000.0
NO_MATCH_INTENSITY = 0.3
DEFAULT_REGION = "LIMA"
DEFAULT_MEAN_TEMPERATURE = 18.0
ZSCORE_EPS = 1e-5
MAX_REGIONS = 10_000


def cases_by_region(cases: DataFrame) -> DataFrame:
    """Per raw region text: cases with a parsable date, scaled by the largest count."""
    per = (cases.where(F.col("DEPARTAMENTO").isNotNull())
                .groupBy("DEPARTAMENTO")
                .agg(F.count("fecha").alias("casos")))
    top = per.agg(F.max("casos").alias("_max"))
    return (per.crossJoin(F.broadcast(top))
               .withColumn("intensidad", F.try_divide(F.col("casos").cast("double"),
                                                      F.nullif(F.col("_max"), F.lit(0)).cast("double")))
               .drop("_max"))


def monthly_temperature_zscore(temps: DataFrame) -> DataFrame:
    """Mean anomaly per month text, standardised across months (sample deviation)."""
    if "AnioMes" not in temps.columns or "TempDiff" not in temps.columns:
        return temps.sparkSession.createDataFrame([], "AnioMes string, m double, z double")
    per = (temps.where(F.col("AnioMes").isNotNull())
                .groupBy("AnioMes").agg(F.avg("TempDiff").alias("m"))
                .where(F.col("m").isNotNull()))
    stats = per.agg(F.avg("m").alias("_mean"), F.stddev_samp("m").alias("_sd"))
    return (per.crossJoin(F.broadcast(stats))
               .withColumn("z", (F.col("m") - F.col("_mean")) / (F.col("_sd") + F.lit(ZSCORE_EPS)))
               .drop("_mean", "_sd"))


def global_factors(by_region: DataFrame, zscores: DataFrame) -> DataFrame:
    """One row: mean case intensity and mean temperature z-score, 0.0 when empty."""
    c = by_region.agg(F.coalesce(F.avg("intensidad"), F.lit(0.0)).alias("covid_intensity"))
    t = zscores.agg(F.coalesce(F.avg("z"), F.lit(0.0)).alias("temperatura_anomalia"))
    return c.crossJoin(t)


def latest_anomaly(temps: DataFrame) -> DataFrame:
    """One row: anomaly of the last reading (largest ``reading_id``), 2 dp half-even."""
    return temps.agg(half_even(F.max_by("TempDiff", "reading_id"), 2).alias("anomalia"))


def _location_counts(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("DEPARTAMENTO").isNotNull()).groupBy("DEPARTAMENTO").agg(
        F.count(F.lit(1)).alias("_n"))


def intensity_from_location_counts(per_location: DataFrame, regions: DataFrame,
                                   match: str = "substring") -> DataFrame:
    """Per region: summed counts (``_n``) of matching locations; intensity
    min(n / 100000, 1), or 0.3 for 0.

    ``match='substring'``: the upper-cased location contains the upper-cased,
    stripped region name (so a name inside a longer name also counts).
    ``match='exact'``: the upper-cased, stripped location equals the name
    (an equi-join, so each location counts for at most one region).
    """
    dims = require_small(regions.select("region", "position"), "regions", MAX_REGIONS)
    key = F.upper(strip_ws(F.col("region")))
    if match == "exact":
        locs = per_location.withColumn("_loc", strip_ws(F.upper("DEPARTAMENTO")))
        cond = F.col("_loc") == key
    elif match == "substring":
        locs = per_location.withColumn("_loc", F.upper("DEPARTAMENTO"))
        cond = F.col("_loc").contains(key)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    matched = locs.join(dims, cond).groupBy("region").agg(F.sum("_n").alias("n"))
    # One row per region of the checked dimension, so no second count (a full case scan) is needed.
    out = regions.select("region", "position").join(F.broadcast(matched), "region", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "region", "position", n.alias("n"),
        F.when(n > 0, F.least(n / F.lit(CASES_FOR_FULL_INTENSITY), F.lit(1.0)))
         .otherwise(F.lit(NO_MATCH_INTENSITY)).alias("intensity"))


def region_case_intensity(cases: DataFrame, regions: DataFrame, match: str = "substring") -> DataFrame:
    """Per region: case rows whose location matches the region name (see ``match``)."""
    return intensity_from_location_counts(_location_counts(cases), regions, match)


def region_case_stats(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: count of its first matching raw location, intensity, static class.

    Each raw location (upper-cased, stripped) goes to the first region in
    position order whose name it contains or is contained in; a region keeps
    the count of the first of its locations in byte order.
    """
    dims = require_small(regions.select("region", "position"), "regions", MAX_REGIONS)
    locs = _location_counts(cases).withColumn("_key", strip_ws(F.upper("DEPARTAMENTO")))
    cond = F.col("_key").contains(F.col("region")) | F.col("region").contains(F.col("_key"))
    first_region = (locs.join(dims, cond)
                        .groupBy("DEPARTAMENTO", "_n")
                        .agg(F.min_by("region", "position").alias("region")))
    per_region = first_region.groupBy("region").agg(F.min_by("_n", "DEPARTAMENTO").alias("casos"))
    # One row per region of the checked dimension, so no second count (a full case scan) is needed.
    out = regions.join(F.broadcast(per_region), "region", "left")
    casos = F.coalesce(F.col("casos"), F.lit(0)).cast("long")
    return out.select(
        "region", "position", casos.alias("casos"),
        F.when(F.col("casos").isNotNull(), F.least(casos / F.lit(CASES_FOR_FULL_INTENSITY), F.lit(1.0)))
         .otherwise(F.lit(NO_MATCH_INTENSITY)).alias("intensidad"),
        F.col("risk_class").alias("impacto"))


def office_region_cases(cases: DataFrame, offices: DataFrame, **period: Column) -> DataFrame:
    """(region, *period, casos): dated cases per office region and period.

    A case counts for every region whose name its location contains.
    """
    per_location = (cases.where(F.col("DEPARTAMENTO").isNotNull() & F.col("fecha").isNotNull())
                    .groupBy(F.upper("DEPARTAMENTO").alias("_loc"), *(c.alias(name) for name, c in period.items()))
                    .agg(F.count(F.lit(1)).alias("_n")))
    default = offices.sparkSession.range(1).select(F.lit(DEFAULT_REGION).alias("region"))
    names = offices.select("region").where(F.col("region").isNotNull()).union(default).distinct()
    return (per_location.join(maybe_broadcast(names), F.col("_loc").contains(F.upper(strip_ws("region"))))
            .groupBy("region", *period).agg(F.sum("_n").alias("casos")))


def monthly_region_cases(cases: DataFrame, offices: DataFrame) -> DataFrame:
    """(region, anio, mes, casos, covid_intensity) per office region and month with cases.

    The intensity is the share of the largest such count.
    """
    per = office_region_cases(cases, offices, anio=F.year("fecha"), mes=F.month("fecha"))
    top = per.agg(F.max("casos").alias("_top"))
    return per.crossJoin(F.broadcast(top)).withColumn("covid_intensity", F.col("casos") / F.col("_top")).drop("_top")


def _as_of(moments: DataFrame, events: DataFrame, by: list[str], at: str, value: str, pick: Callable[[Column], Column]) -> DataFrame:
    """``moments`` (by, at) with ``pick`` of the values of all ``events`` (by, at, value) before each.

    Moments and events are sorted into one line of time per group, so no row meets more
    than its neighbours.  Both sides hold one row per group and moment at most.
    """
    line = (moments.select(*by, at, F.lit(None).alias(value), F.lit(0).alias("_kind"))
            .union(events.select(*by, at, value, F.lit(1))))
    # A moment stands before the events of the same time, so it doesn't see them.
    before = Window.partitionBy(*by).orderBy(at, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return line.withColumn(value, pick(F.col(value)).over(before)).where("_kind = 0").drop("_kind")


def with_known_factors(loans: DataFrame, cases: DataFrame, temps: DataFrame, offices: DataFrame) -> DataFrame:
    """Add casos, covid_intensity and temperatura_anomalia as they were known before each loan's date.

    ``loans`` has region and fecha (date).  Cases count from the day after; a reading counts
    from the month after, the latest month and then the largest ``reading_id`` first.
    Undated loans get 0.
    """
    days = loans.select("region", "fecha").where("fecha is not null").distinct()
    per_day = office_region_cases(cases, offices, fecha=F.col("fecha"))
    casos = _as_of(days, per_day, ["region"], "fecha", "casos", F.sum)
    month = F.trunc("fecha", "month")
    months = days.select(month.alias("_mes")).distinct()
    readings = (temps.where(F.col("mes").isNotNull() & F.col("TempDiff").isNotNull()).groupBy(F.trunc("mes", "month").alias("_mes"))
                .agg(F.max_by("TempDiff", "reading_id").alias("temperatura_anomalia")))
    anomaly = _as_of(months, readings, [], "_mes", "temperatura_anomalia", lambda c: F.last(c, ignorenulls=True))
    out = loans.join(casos, ["region", "fecha"], "left").withColumn("_mes", month).join(anomaly, "_mes", "left").drop("_mes")
    return (out.fillna(0, ["casos"]).fillna(0.0, ["temperatura_anomalia"])
            .withColumn("covid_intensity", F.least(F.col("casos") / F.lit(CASES_FOR_FULL_INTENSITY), F.lit(1.0))))


def plain_name(c: str) -> Column:
    """A region name to compare: upper case, without the separate word REGION, single inner spaces."""
    without = F.regexp_replace(F.upper(c), r"(?<!\S)REGION(?!\S)", "")
    return F.trim(F.regexp_replace(without, r"\s+", " "))


def match_names(texts: DataFrame, regions: DataFrame, most_edits: int = 2) -> DataFrame:
    """Add region, distancia and estado to distinct region names as typed (``texto``).

    A name matches a region within ``most_edits`` single-character edits, if that is less
    than a third of the region's name; the nearest counts, and a tie stays open.
    """
    names = require_small(regions.select(F.col("region").alias("_region"), plain_name("region").alias("_name")), "regions", MAX_REGIONS)
    typed = texts.withColumn("_typed", plain_name("texto"))
    d = F.levenshtein("_typed", "_name", most_edits)
    near = (typed.join(names, (d >= 0) & (3 * d < F.length("_name"))).groupBy("texto")
            .agg(F.min(F.struct(d.alias("d"), F.col("_region").alias("region"))).alias("_best"), F.collect_list(d).alias("_all")))
    ties = F.size(F.filter("_all", lambda x: x == F.col("_best.d")))
    estado = (F.when(F.col("_best").isNull(), "desconocido").when(F.col("_best.d") == 0, "directo")
              .when(ties == 1, "corregido").otherwise("ambiguo"))
    out = texts.join(near, "texto", "left").withColumn("estado", estado)
    return (out.withColumn("region", F.when(F.col("estado").isin("directo", "corregido"), F.col("_best.region")))
            .withColumn("distancia", F.col("_best.d")).drop("_best", "_all"))


def anomaly_by_month(temps: DataFrame) -> DataFrame:
    """(anio, mes, temperatura_anomalia): standardised anomaly per month, however the month is written."""
    months = temps.where(F.col("mes").isNotNull()).withColumn("AnioMes", F.date_format("mes", "yyyy-MM"))
    month = F.to_date(F.concat("AnioMes", F.lit("-01")))
    return monthly_temperature_zscore(months).select(
        F.year(month).alias("anio"), F.month(month).alias("mes"), F.col("z").alias("temperatura_anomalia"))


def with_local_factors(loans: DataFrame, cases: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add casos, covid_intensity and temperatura_anomalia of each loan's region and month; 0 where there are none.

    Spark broadcasts the two monthly tables by their size at run time.
    """
    return (loans.join(cases, ["region", "anio", "mes"], "left").join(anomalies, ["anio", "mes"], "left")
            .fillna(0, ["casos"]).fillna(0.0, ["covid_intensity", "temperatura_anomalia"]))


def region_temperature(regions: DataFrame, latest: DataFrame) -> DataFrame:
    """Per region: coordinates, latest anomaly, historic mean and current temperature."""
    media = F.coalesce(F.col("mean_temp"), F.lit(DEFAULT_MEAN_TEMPERATURE))
    return regions.crossJoin(F.broadcast(latest)).select(
        "region", "position", "lat", "lon", "anomalia", media.alias("temp_media"),
        half_up(media + F.col("anomalia"), 1).alias("temp_actual"))


def office_region(df: DataFrame, offices: DataFrame, office_col: str = "IdOficinaDesembolso") -> DataFrame:
    """Add ``region`` of the row's office; unknown or NULL offices give LIMA."""
    dim = maybe_broadcast(offices.select(F.col("office_id").alias("_office"),
                                         F.col("region").alias("_office_region")))
    out = df.join(dim, F.col(office_col) == F.col("_office"), "left")
    return out.withColumn("region", F.coalesce(F.col("_office_region"), F.lit(DEFAULT_REGION))) \
              .drop("_office", "_office_region")


def with_region_coordinates(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``lat``/``lon`` of ``region``; regions without coordinates get LIMA's."""
    coords = regions.select(F.col("region").alias("_r"), F.col("lat").alias("_lat"),
                            F.col("lon").alias("_lon"))
    # One row always, with NULLs when the table has no default region.
    lima = coords.where(F.col("_r") == DEFAULT_REGION).agg(
        F.first("_lat").alias("_lima_lat"), F.first("_lon").alias("_lima_lon"))
    out = df.join(maybe_broadcast(coords), F.col("region") == F.col("_r"), "left") \
            .crossJoin(F.broadcast(lima))
    has = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return out.withColumn("lat", F.when(has, F.col("_lat")).otherwise(F.col("_lima_lat"))) \
              .withColumn("lon", F.when(has, F.col("_lon")).otherwise(F.col("_lima_lon"))) \
              .drop("_r", "_lat", "_lon", "_lima_lat", "_lima_lon")


def resolve_external_factors(apps: DataFrame, offices: DataFrame, intensity: DataFrame,
                             latest: DataFrame) -> DataFrame:
    """Add ``region``, its case intensity and the latest anomaly to each application.

    Region = the asked-for name (upper-cased, stripped) when given, else the
    region of a non-zero office, else LIMA.  Names matching no region get 0.3.
    """
    asked = strip_ws(F.upper(F.col("departamento")))
    dim = maybe_broadcast(offices.select(F.col("office_id").alias("_office"),
                                         F.col("region").alias("_office_region")))
    office = F.when(F.col("IdOficinaDesembolso") != 0, F.col("IdOficinaDesembolso"))
    out = apps.join(dim, office == F.col("_office"), "left")
    region = F.when(asked.isNotNull() & (asked != ""), asked) \
              .otherwise(F.coalesce(F.col("_office_region"), F.lit(DEFAULT_REGION)))
    out = out.withColumn("region", region).drop("_office", "_office_region")
    # One row per region of a dimension that was checked when the cases were matched to it.
    inten = F.broadcast(intensity.select(F.col("region").alias("_ir"), F.col("intensity").alias("_intensity")))
    out = out.join(inten, F.col("region") == F.col("_ir"), "left") \
             .withColumn("_covid", F.coalesce(F.col("_intensity"), F.lit(NO_MATCH_INTENSITY))) \
             .drop("_ir", "_intensity")
    return out.crossJoin(F.broadcast(latest.select(F.col("anomalia").alias("_anomalia"))))


def factor_bands(stats: DataFrame, temperature: DataFrame) -> DataFrame:
    """Bands and alert flags per region from case intensity and anomaly."""
    t = temperature.select("region", "anomalia")
    out = stats.select("region", "position", "intensidad").join(t, "region", "left")
    i, a = F.col("intensidad"), F.col("anomalia")
    return out.select(
        "region", "position",
        F.when(i < 0.3, "low").when(i < 0.6, "medium").otherwise("high").alias("banda_covid"),
        F.when(a > 1, "hot").when(a < -1, "cold").when(a.isNotNull(), "normal").alias("banda_temp"),
        (i > 0.6).alias("alerta_covid"),
        F.coalesce(a > 1, F.lit(False)).alias("alerta_temp"))


def top_by(df: DataFrame, value_col: str, n: int, descending: bool = True) -> DataFrame:
    """The ``n`` rows with the largest (or smallest) value, ties by position; adds rank."""
    order = [F.col(value_col).desc() if descending else F.col(value_col).asc(), F.col("position").asc()]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))
