"""Jobs over the external sources: case reports, temperature readings, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.columns import half_up
from quipu.operators import regions as R
from quipu.session import new_run_dir, write_and_reload
from quipu.sources import tables
from quipu.sources.sinks import write_csv


def load_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports: region, result date, age and sex as given, plus the parsed date."""
    return tables.load_case_reports(spark, data_dir)


def load_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with their order column and the parsed month."""
    return tables.load_temperature(spark, data_dir)


def cases_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with a parsable date per raw region text, scaled by the largest count."""
    return R.cases_by_region(tables.load_case_reports(spark, data_dir))


def monthly_temperature_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly per month text, standardised across months."""
    return R.monthly_temperature_zscore(tables.load_temperature(spark, data_dir))


def global_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the global case-intensity and temperature factors for training."""
    cases = tables.load_case_reports(spark, data_dir)
    temps = tables.load_temperature(spark, data_dir)
    return R.global_factors(R.cases_by_region(cases), R.monthly_temperature_zscore(temps))


def latest_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly of the most recent temperature reading, 2 dp."""
    return R.latest_anomaly(tables.load_temperature(spark, data_dir))


def region_case_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: case rows whose location contains the region name; capped intensity."""
    out = R.region_case_intensity(tables.load_case_reports(spark, data_dir),
                                  tables.load_regions(spark, data_dir))
    return out.select("region", "n", "intensity")


def region_case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: cases of its first matching location, capped intensity, static class."""
    out = R.region_case_stats(tables.load_case_reports(spark, data_dir),
                              tables.load_regions(spark, data_dir))
    return out.select("region", "casos", "intensidad", "impacto")


def region_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: coordinates, latest anomaly, historic mean and current temperature."""
    out = R.region_temperature(tables.load_regions(spark, data_dir), latest_anomaly(spark, data_dir))
    return out.select("region", "lat", "lon", "anomalia", "temp_media", "temp_actual")


def region_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: its share of cases, with the table's totals on every row."""
    stats = R.region_case_stats(tables.load_case_reports(spark, data_dir),
                                tables.load_regions(spark, data_dir))
    tot = stats.agg(F.sum("casos").alias("total_casos"), F.avg("intensidad").alias("media_intensidad"),
                    F.max("intensidad").alias("max_intensidad"), F.count(F.lit(1)).alias("n_regiones"))
    return stats.crossJoin(F.broadcast(tot)).select(
        "region", F.try_divide(F.col("casos").cast("double"),
                               F.nullif(F.col("total_casos"), F.lit(0)).cast("double")).alias("share"),
        F.col("total_casos").cast("long"), "media_intensidad", "max_intensidad",
        F.col("n_regiones").cast("long"))


def region_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max and min anomaly and region count over the per-region temperature table."""
    t = region_temperature(spark, data_dir)
    return t.agg(F.avg("anomalia").alias("media"), F.max("anomalia").alias("maxima"),
                 F.min("anomalia").alias("minima"), F.count(F.lit(1)).alias("n_regiones"))


def top_regions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The regions with the highest case intensity (ties by list position)."""
    stats = R.region_case_stats(tables.load_case_reports(spark, data_dir),
                                tables.load_regions(spark, data_dir))
    return R.top_by(stats, "intensidad", n).select(F.col("rank").cast("int"), "region", "intensidad", "casos")


def temperature_extremes(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The warmest and coldest regions by current temperature."""
    t = R.region_temperature(tables.load_regions(spark, data_dir), latest_anomaly(spark, data_dir)) \
         .where(F.col("temp_actual").isNotNull())
    warm = R.top_by(t, "temp_actual", n, descending=True).withColumn("extremo", F.lit("warm"))
    cold = R.top_by(t, "temp_actual", n, descending=False).withColumn("extremo", F.lit("cold"))
    return warm.unionByName(cold).select("extremo", F.col("rank").cast("int"), "region", "temp_actual")


def factor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and temperature bands per region, with alert flags."""
    regions = tables.load_regions(spark, data_dir)
    stats = R.region_case_stats(tables.load_case_reports(spark, data_dir), regions)
    temp = R.region_temperature(regions, latest_anomaly(spark, data_dir))
    return R.factor_bands(stats, temp).select("region", "banda_covid", "banda_temp",
                                              "alerta_covid", "alerta_temp")


def region_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: intensity %, cases, anomaly, current temperature and static class."""
    regions = tables.load_regions(spark, data_dir)
    stats = R.region_case_stats(tables.load_case_reports(spark, data_dir), regions)
    temp = R.region_temperature(regions, latest_anomaly(spark, data_dir)).select(
        "region", "anomalia", "temp_actual")
    out = stats.join(temp, "region", "left")
    return out.select(
        "region", half_up(F.lit(100.0) * F.col("intensidad"), 1).alias("intensidad_pct"), "casos",
        half_up(F.coalesce(F.col("anomalia"), F.lit(0.0)), 2).alias("anomalia"),
        half_up(F.coalesce(F.col("temp_actual"), F.lit(0.0)), 1).alias("temp_actual"),
        "impacto")


def region_factor_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-region factor table, written as CSV with a header and read back."""
    path = out_dir or new_run_dir(spark, "region_factor_export")
    table = region_factor_table(spark, data_dir)
    return write_csv(table.coalesce(1), path, table.schema)


def match_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region name as typed in case reports and applications, with the region it stands for.

    Ambiguous and unknown names are also written to a table of their own, for review.
    """
    typed = lambda name, c, cases, apps: (tables.read_table(spark, data_dir, name).groupBy(F.col(c).alias("texto"))
                                          .agg(cases.alias("n_casos"), apps.alias("n_solicitudes")))
    n, none = F.count(F.lit(1)), F.sum(F.lit(0))
    texts = (typed("case_reports", "DEPARTAMENTO", n, none).union(typed("applications", "departamento", none, n)).where("texto is not null")
             .groupBy("texto").agg(F.sum("n_casos").alias("n_casos"), F.sum("n_solicitudes").alias("n_solicitudes")))
    path = new_run_dir(spark, "match_region_names")
    texts = write_and_reload(texts, f"{path}/texts")
    matched = write_and_reload(R.match_names(texts, tables.load_regions(spark, data_dir)), f"{path}/matched")
    matched.where(F.col("region").isNull()).write.parquet(f"{path}/review")
    return matched.select("texto", "n_casos", "n_solicitudes", "region", "distancia", "estado")
