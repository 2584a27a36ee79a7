"""Reference SQL (DuckDB) for the deterministic jobs, one constant per job.

The statements run over views named like the tables (``applications``,
``loan_history``, ``case_reports``, ...) and restate each job's rules in
plain SQL, independently of the Spark plan; the tests run both and compare.
Shared steps are written once as CTE fragments and composed below.
"""

from __future__ import annotations

from quipu.functions import fuzzy_terms as ft
from quipu.sources.schemas import LOAN_COLUMN_TYPES, MARITAL_RECODE

APP_DOUBLES = ["monto", "TasaEfectiva", "SalarioNormalizado", "MaxMontoInterno", "Bal_TotalActivosNormalizado",
               "NetoIngresosNegocioNormalizado", "LiquidezDisponibleNormalizado", "covid_intensity",
               "temperatura_anomalia"]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _clip(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def _ratio(num: str, den: str) -> str:
    raw = f"CASE WHEN {den} + 1e-5 = 0 THEN NULL ELSE {num} / ({den} + 1e-5) END"
    return _clip(f"({raw})", 0.0, 10.0)


def _tri(x: str, a: float, b: float, c: float) -> str:
    a, b, c = float(a), float(b), float(c)
    if a == b:
        return f"(CASE WHEN {x} < {a} THEN 0.0 ELSE greatest(0.0, ({c} - {x}) / {c - b}) END)"
    if b == c:
        return f"(CASE WHEN {x} > {c} THEN 0.0 ELSE greatest(0.0, ({x} - {a}) / {b - a}) END)"
    return f"greatest(0.0, least(({x} - {a}) / {b - a}, ({c} - {x}) / {c - b}))"


APPS_CTE = (
    "apps AS (SELECT * REPLACE ("
    + ", ".join(_nan_null(c) for c in APP_DOUBLES)
    + ") FROM (SELECT DISTINCT ON (application_id) * FROM applications ORDER BY application_id))"
)

PREP_APPS_CTE = APPS_CTE + """,
prep AS (
  SELECT * REPLACE (coalesce(covid_intensity, 0.3) AS covid_intensity,
                    coalesce(temperatura_anomalia, 0.0) AS temperatura_anomalia),
         """ + _ratio("monto", "SalarioNormalizado") + """ AS ratio_deuda_ingreso,
         """ + _clip("(MaxMontoInterno / 50000.0)", 0.0, 1.0) + """ AS MaxMontoInterno_normalizado
  FROM apps)"""


def fuzzy_ctes(src: str, key: str) -> str:
    """CTEs ``fz_in``, ``fz_m`` (memberships), ``fz_w`` (cuts) and ``fz`` (score) over ``src``."""
    inputs = []
    for v in ft.FUZZY_INPUTS:
        x = f"coalesce(CAST({v.column} AS DOUBLE), {float(v.default)})"
        inputs.append(f"{_clip(x, float(v.lo), float(v.hi))} AS x_{v.name}")
    members = [f"{_tri('x_' + v.name, *abc)} AS {v.name}_{t}" for v in ft.FUZZY_INPUTS for t, abc in v.terms.items()]
    by_term: dict[str, list[str]] = {t: [] for t in ft.OUTPUT_TERMS}
    for ants, term in ft.RULES:
        parts = [a.replace(".", "_") for a in ants]
        by_term[term].append(f"least({', '.join(parts)})" if len(parts) > 1 else parts[0])
    cuts = [(f"greatest({', '.join(s)})" if len(s) > 1 else s[0]) + f" AS w_{t}" for t, s in by_term.items()]
    names = list(ft.OUTPUT_TERMS)
    cut_points = []
    for t, (a, b, c) in ft.OUTPUT_TERMS.items():
        cut_points += [f"{float(a)} + w_{t} * {float(b - a)}", f"{float(c)} - w_{t} * {float(c - b)}"]
    y = "greatest(" + ", ".join(f"least(w_{t}, {_tri('x', *ft.OUTPUT_TERMS[t])})" for t in names) + ")"
    return f"""fz_in AS (SELECT {key}, {', '.join(inputs)} FROM {src}),
fz_m AS (SELECT {key}, {', '.join(members)} FROM fz_in),
fz_w AS (SELECT *, {', '.join(cuts)} FROM fz_m),
fz_k AS (SELECT *, list_sort(list_concat(CAST(range(0, 101) AS DOUBLE[]), [{', '.join(cut_points)}])) AS k FROM fz_w),
fz_y AS (SELECT *, list_transform(k, lambda x: {y}) AS y FROM fz_k),
fz_s AS (
  SELECT *,
    list_sum(list_transform(range(1, len(k)), lambda i: (k[i + 1] - k[i]) * (y[i] + y[i + 1]) / 2.0)) AS area,
    list_sum(list_transform(range(1, len(k)), lambda i: (k[i + 1] - k[i])
        * (k[i] * (2.0 * y[i] + y[i + 1]) + k[i + 1] * (y[i] + 2.0 * y[i + 1])) / 6.0)) AS moment
  FROM fz_y),
fz AS (
  SELECT *, round(CASE WHEN area > 0 THEN moment / area ELSE 50.0 END, 9) AS score,
         greatest({', '.join('w_' + t for t in names)}) > 0 AS rule_fired
  FROM fz_s)"""


def _band(s: str) -> str:
    whens = " ".join(f"WHEN {s} < {float(b)} THEN '{n}'" for b, n in ft.SCORE_BANDS)
    return f"CASE {whens} ELSE '{ft.TOP_BAND}' END"


MEMBERSHIP_COLS = [f"{v.name}_{t}" for v in ft.FUZZY_INPUTS for t in v.terms]
CUT_COLS = [f"w_{t}" for t in ft.OUTPUT_TERMS]

PREPARE_APPLICATIONS_SQL = f"""WITH {PREP_APPS_CTE}
SELECT application_id, ratio_deuda_ingreso, MaxMontoInterno_normalizado, covid_intensity, temperatura_anomalia
FROM prep"""

CAPPED_PRIOR_DEBT_SQL = f"""WITH {PREP_APPS_CTE}
SELECT application_id, MaxMontoInterno_normalizado FROM prep"""

DECODE_FORM_CODES_SQL = f"""WITH {APPS_CTE}
SELECT application_id, CASE WHEN NivelInstruccion BETWEEN 1 AND 8 THEN NivelInstruccion ELSE 4 END AS NivelInstruccion
FROM apps"""

FUZZY_MEMBERSHIPS_SQL = f"""WITH {PREP_APPS_CTE}, {fuzzy_ctes('prep', 'application_id')}
SELECT application_id, {', '.join(MEMBERSHIP_COLS)} FROM fz_m"""

FUZZY_RULE_STRENGTHS_SQL = f"""WITH {PREP_APPS_CTE}, {fuzzy_ctes('prep', 'application_id')}
SELECT application_id, {', '.join(CUT_COLS)}, rule_fired FROM fz"""

FUZZY_SCORE_SQL = f"""WITH {PREP_APPS_CTE}, {fuzzy_ctes('prep', 'application_id')}
SELECT application_id, score AS score_difuso, rule_fired FROM fz"""

FUZZY_BAND_SQL = f"""WITH {PREP_APPS_CTE}, {fuzzy_ctes('prep', 'application_id')}
SELECT application_id, score AS score_difuso, {_band('score')} AS interpretacion_difusa FROM fz"""

FUZZY_ONLY_CTE = f"""{PREP_APPS_CTE}, {fuzzy_ctes('prep', 'application_id')},
fo AS (
  SELECT application_id, score AS s,
    CASE WHEN score < 35 THEN 'BAJO_RIESGO' WHEN score < 65 THEN 'MEDIO_RIESGO' ELSE 'ALTO_RIESGO' END AS clase,
    CASE WHEN score < 35 THEN 100.0 - 20.0 * score / 35.0 WHEN score < 65 THEN 70.0
         ELSE 80.0 + 20.0 * (score - 65.0) / 35.0 END AS confianza,
    CASE WHEN score < 50 THEN 100.0 - score ELSE 0.0 END AS w_bajo,
    CASE WHEN score > 30 AND score < 70 THEN 100.0 - 2.0 * abs(50.0 - score) ELSE 0.0 END AS w_medio,
    CASE WHEN score > 50 THEN score ELSE 0.0 END AS w_alto,
    {_band('score')} AS interpretacion_difusa
  FROM fz)"""

FUZZY_ONLY_DECISION_SQL = f"""WITH {FUZZY_ONLY_CTE}
SELECT application_id, clase, confianza, s AS score_difuso, w_bajo, w_medio, w_alto, interpretacion_difusa FROM fo"""

SCORE_SUMMARY_SQL = f"""WITH {FUZZY_ONLY_CTE}
SELECT count(*) AS n, avg(confianza) AS conf_media, min(confianza) AS conf_min, max(confianza) AS conf_max,
       avg(s) AS score_medio, min(s) AS score_min, max(s) AS score_max FROM fo"""

RISK_DISTRIBUTION_SQL = f"""WITH {FUZZY_ONLY_CTE},
classes(clase) AS (VALUES ('BAJO_RIESGO'), ('MEDIO_RIESGO'), ('ALTO_RIESGO')),
counts AS (SELECT clase, count(*) AS n FROM fo GROUP BY clase),
total AS (SELECT count(*) AS t FROM fo)
SELECT c.clase, coalesce(n, 0) AS n, CASE WHEN t = 0 THEN NULL ELSE 100.0 * coalesce(n, 0) / t END AS pct
FROM classes c LEFT JOIN counts USING (clase), total"""

VALIDATE_APPLICATIONS_SQL = """WITH apps AS (SELECT DISTINCT ON (application_id) * FROM applications ORDER BY application_id),
chk AS (
  SELECT application_id, list_filter([
    CASE WHEN isnan(monto) OR monto <= 0 THEN 'monto' END,
    CASE WHEN PlazoReal < 1 OR PlazoReal > 360 THEN 'PlazoReal' END,
    CASE WHEN EdadDesembolsoNormalizada < 18 OR EdadDesembolsoNormalizada > 100 THEN 'EdadDesembolsoNormalizada' END,
    CASE WHEN isnan(SalarioNormalizado) OR SalarioNormalizado < 0 THEN 'SalarioNormalizado' END,
    CASE WHEN ScoreOriginacionMicro < 0 OR ScoreOriginacionMicro > 1000 THEN 'ScoreOriginacionMicro' END,
    CASE WHEN Score_Sobreendeudamiento < 0 OR Score_Sobreendeudamiento > 1000 THEN 'Score_Sobreendeudamiento' END
  ], lambda e: e IS NOT NULL) AS errores FROM apps)
SELECT application_id, len(errores) = 0 AS valido, errores FROM chk"""

KEY_FACTORS_SQL = f"""WITH {APPS_CTE},
v AS (
  SELECT application_id,
    coalesce(monto, 0.0) / (coalesce(SalarioNormalizado, 1.0) + 1e-5) AS r,
    CAST(coalesce(iAntiguedadBancarizado, 0) AS DOUBLE) AS t,
    CAST(coalesce(ScoreOriginacionMicro, 0) AS DOUBLE) AS sc,
    coalesce(covid_intensity, 0.0) AS cv
  FROM apps),
f AS (
  SELECT application_id, 1 AS k, 'ratio_deuda_ingreso' AS factor, r AS valor,
         CASE WHEN r > 5 THEN 'NEGATIVO' WHEN r < 2 THEN 'POSITIVO' END AS polaridad FROM v
  UNION ALL SELECT application_id, 2, 'iAntiguedadBancarizado', t,
         CASE WHEN t < 12 THEN 'NEGATIVO' WHEN t > 36 THEN 'POSITIVO' END FROM v
  UNION ALL SELECT application_id, 3, 'ScoreOriginacionMicro', sc,
         CASE WHEN sc < 500 THEN 'NEGATIVO' WHEN sc > 700 THEN 'POSITIVO' END FROM v
  UNION ALL SELECT application_id, 4, 'covid_intensity', cv, CASE WHEN cv > 0.6 THEN 'NEGATIVO' END FROM v)
SELECT application_id, CAST(row_number() OVER (PARTITION BY application_id ORDER BY k) AS INTEGER) AS orden,
       factor, valor, polaridad
FROM f WHERE polaridad IS NOT NULL"""

# --- loan history -------------------------------------------------------------------

LOAN_COLS = list(LOAN_COLUMN_TYPES)
DISTINCT_LOANS_CTE = "dl AS (SELECT DISTINCT ON (loan_id) * FROM loan_history ORDER BY loan_id)"

DEBT_INCOME_RATIO_SQL = f"""WITH {DISTINCT_LOANS_CTE}
SELECT loan_id, {_ratio('monto', 'SalarioNormalizado')} AS ratio_deuda_ingreso FROM dl"""

MINMAX_PRIOR_DEBT_SQL = f"""WITH {DISTINCT_LOANS_CTE},
mm AS (SELECT min(MaxMontoInterno) AS lo, max(MaxMontoInterno) AS hi FROM dl)
SELECT loan_id, (MaxMontoInterno - lo) / (hi - lo + 1e-5) AS MaxMontoInterno_normalizado FROM dl, mm"""


def _grant_date(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({s}, '\\d{{8}}') THEN try_strptime({s}, '%Y%m%d') END")


LOAN_DATE_PARTS_SQL = f"""WITH {DISTINCT_LOANS_CTE},
d AS (SELECT loan_id, {_grant_date('fechaotorgamiento')} AS fecha FROM dl)
SELECT loan_id, fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes FROM d"""

IMPUTE_BUREAU_SCORES_SQL = f"""WITH {DISTINCT_LOANS_CTE},
med AS (SELECT quantile_cont(ScoreOriginacionMicro, 0.5) AS m1, quantile_cont(Score_Sobreendeudamiento, 0.5) AS m2 FROM dl)
SELECT loan_id, coalesce(CAST(ScoreOriginacionMicro AS DOUBLE), m1) AS ScoreOriginacionMicro,
       coalesce(CAST(Score_Sobreendeudamiento AS DOUBLE), m2) AS Score_Sobreendeudamiento FROM dl, med"""

IMPUTE_ZERO_FIELDS_SQL = f"""WITH {DISTINCT_LOANS_CTE}
SELECT loan_id, coalesce(iAntiguedadBancarizado, 0) AS iAntiguedadBancarizado,
       coalesce(Bal_TotalActivosNormalizado, 0.0) AS Bal_TotalActivosNormalizado,
       coalesce(NetoIngresosNegocioNormalizado, 0.0) AS NetoIngresosNegocioNormalizado,
       coalesce(LiquidezDisponibleNormalizado, 0.0) AS LiquidezDisponibleNormalizado FROM dl"""


def _marital(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in MARITAL_RECODE.items())
    return f"CASE {whens} ELSE 'OTRO' END"


RECODE_MARITAL_SQL = f"""WITH {DISTINCT_LOANS_CTE}
SELECT loan_id, {_marital('EstadoCivil')} AS EstadoCivil FROM dl"""

FILTER_VALID_LABELS_SQL = "SELECT loan_id, Class_202309FM FROM loan_history WHERE Class_202309FM IN (0, 1)"

ARREARS_CLASS_SQL = f"""WITH {DISTINCT_LOANS_CTE}
SELECT loan_id, CASE WHEN AtrasoMaximo_202309FM BETWEEN 0 AND 15 THEN 'BAJO_RIESGO'
  WHEN AtrasoMaximo_202309FM BETWEEN 16 AND 60 THEN 'MEDIO_RIESGO'
  WHEN AtrasoMaximo_202309FM BETWEEN 61 AND 9999 THEN 'ALTO_RIESGO' END AS riesgo_atraso FROM dl"""

DEDUP_CTE = ("dd AS (SELECT min(loan_id) AS loan_id, " + ", ".join(LOAN_COLS)
             + ", arg_min_null(AtrasoMaximo_202309FM, loan_id) AS AtrasoMaximo_202309FM FROM loan_history GROUP BY ALL)")

DEDUP_LOANS_SQL = f"""WITH {DEDUP_CTE}
SELECT loan_id, monto, fechaotorgamiento, EstadoCivil, Class_202309FM FROM dd"""

LABEL_DISTRIBUTION_SQL = f"""WITH {DEDUP_CTE}
SELECT Class_202309FM, count(*) AS n FROM dd GROUP BY Class_202309FM"""

MONTHLY_ORIGINATION_PROFILE_SQL = f"""WITH {DEDUP_CTE},
d AS (SELECT *, {_grant_date('fechaotorgamiento')} AS fecha FROM dd)
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS n,
       sum(monto) AS monto_total, avg(TasaEfectiva) AS tasa_media,
       CASE WHEN count(*) FILTER (WHERE Class_202309FM IN (0, 1)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE Class_202309FM = 0) / count(*) FILTER (WHERE Class_202309FM IN (0, 1)) END
         AS tasa_mora
FROM d WHERE fecha IS NOT NULL GROUP BY ALL"""

OFFICE_REGION_SQL = f"""WITH {DISTINCT_LOANS_CTE}
SELECT loan_id, IdOficinaDesembolso, coalesce(o.region, 'LIMA') AS region
FROM dl LEFT JOIN offices o ON dl.IdOficinaDesembolso = o.office_id"""

# --- external sources ---------------------------------------------------------------


def _case_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


CASES_BY_REGION_CTE = f"""cbr0 AS (SELECT DEPARTAMENTO, count({_case_date('FECHA_RESULTADO')}) AS casos
  FROM case_reports WHERE DEPARTAMENTO IS NOT NULL GROUP BY DEPARTAMENTO),
cbr AS (SELECT DEPARTAMENTO, casos, CASE WHEN mx = 0 THEN NULL ELSE casos / mx END AS intensidad
  FROM cbr0, (SELECT max(casos) AS mx FROM cbr0))"""

CASES_BY_REGION_SQL = f"WITH {CASES_BY_REGION_CTE} SELECT * FROM cbr"

ZSCORE_CTE = """tz0 AS (SELECT AnioMes, avg(CASE WHEN isnan(TempDiff) THEN NULL ELSE TempDiff END) AS m
  FROM temperature_readings WHERE AnioMes IS NOT NULL GROUP BY AnioMes),
tz1 AS (SELECT * FROM tz0 WHERE m IS NOT NULL),
tz AS (SELECT AnioMes, m, (m - mu) / (sd + 1e-5) AS z FROM tz1, (SELECT avg(m) AS mu, stddev_samp(m) AS sd FROM tz1))"""

MONTHLY_TEMPERATURE_ZSCORE_SQL = f"WITH {ZSCORE_CTE} SELECT * FROM tz"

GLOBAL_FACTORS_CTE = f"""{CASES_BY_REGION_CTE}, {ZSCORE_CTE},
gf AS (SELECT coalesce((SELECT avg(intensidad) FROM cbr), 0.0) AS covid_intensity,
              coalesce((SELECT avg(z) FROM tz), 0.0) AS temperatura_anomalia)"""

ATTACH_GLOBAL_FACTORS_SQL = f"""WITH {DISTINCT_LOANS_CTE}, {GLOBAL_FACTORS_CTE}
SELECT loan_id, covid_intensity, temperatura_anomalia FROM dl, gf"""

LATEST_ANOMALY_SQL = """SELECT round_even(CASE WHEN isnan(t) THEN NULL ELSE t END, 2) AS anomalia
FROM (SELECT arg_max_null(TempDiff, reading_id) AS t FROM temperature_readings)"""

LATEST_CTE = f"la AS ({LATEST_ANOMALY_SQL})"

STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

INTENSITY_CTE = f"""lc AS (SELECT DEPARTAMENTO, count(*) AS n FROM case_reports WHERE DEPARTAMENTO IS NOT NULL GROUP BY ALL),
rci AS (
  SELECT r.region, r.position, coalesce(sum(lc.n), 0) AS n
  FROM regions r LEFT JOIN lc ON contains(upper(lc.DEPARTAMENTO), upper({STRIP.format('r.region')}))
  GROUP BY r.region, r.position),
rcix AS (SELECT region, position, n, CASE WHEN n > 0 THEN least(n / 100000.0, 1.0) ELSE 0.3 END AS intensity FROM rci)"""

REGION_CASE_INTENSITY_SQL = f"WITH {INTENSITY_CTE} SELECT region, n, intensity FROM rcix"

STATS_CTE = f"""lc2 AS (SELECT DEPARTAMENTO, count(*) AS n, {STRIP.format('upper(DEPARTAMENTO)')} AS k
  FROM case_reports WHERE DEPARTAMENTO IS NOT NULL GROUP BY DEPARTAMENTO),
lm AS (SELECT lc2.DEPARTAMENTO, lc2.n, arg_min(r.region, r.position) AS region
  FROM lc2 JOIN regions r ON contains(lc2.k, r.region) OR contains(r.region, lc2.k)
  GROUP BY lc2.DEPARTAMENTO, lc2.n),
pr AS (SELECT region, arg_min(n, DEPARTAMENTO) AS casos FROM lm GROUP BY region),
rcs AS (SELECT r.region, r.position, coalesce(pr.casos, 0) AS casos,
  CASE WHEN pr.casos IS NULL THEN 0.3 ELSE least(pr.casos / 100000.0, 1.0) END AS intensidad,
  r.risk_class AS impacto
  FROM regions r LEFT JOIN pr USING (region))"""

REGION_CASE_STATS_SQL = f"WITH {STATS_CTE} SELECT region, casos, intensidad, impacto FROM rcs"

RT_CTE = f"""{LATEST_CTE},
rt AS (SELECT region, position, lat, lon, anomalia, coalesce(mean_temp, 18.0) AS temp_media,
  round(coalesce(mean_temp, 18.0) + anomalia, 1) AS temp_actual FROM regions, la)"""

REGION_TEMPERATURE_SQL = f"WITH {RT_CTE} SELECT region, lat, lon, anomalia, temp_media, temp_actual FROM rt"

REGION_CASE_SUMMARY_SQL = f"""WITH {STATS_CTE},
t AS (SELECT sum(casos) AS total_casos, avg(intensidad) AS media_intensidad, max(intensidad) AS max_intensidad,
  count(*) AS n_regiones FROM rcs)
SELECT region, CASE WHEN total_casos = 0 THEN NULL ELSE casos / total_casos END AS share,
       CAST(total_casos AS BIGINT) AS total_casos, media_intensidad, max_intensidad, n_regiones FROM rcs, t"""

REGION_TEMPERATURE_SUMMARY_SQL = f"""WITH {RT_CTE}
SELECT avg(anomalia) AS media, max(anomalia) AS maxima, min(anomalia) AS minima, count(*) AS n_regiones FROM rt"""

TOP_REGIONS_SQL = f"""WITH {STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY intensidad DESC, position) AS INTEGER) AS rank, region, intensidad, casos
FROM rcs ORDER BY intensidad DESC, position LIMIT 5"""

TEMPERATURE_EXTREMES_SQL = f"""WITH {RT_CTE},
ok AS (SELECT * FROM rt WHERE temp_actual IS NOT NULL),
w AS (SELECT 'warm' AS extremo, CAST(row_number() OVER (ORDER BY temp_actual DESC, position) AS INTEGER) AS rank,
  region, temp_actual FROM ok),
c AS (SELECT 'cold' AS extremo, CAST(row_number() OVER (ORDER BY temp_actual, position) AS INTEGER) AS rank,
  region, temp_actual FROM ok)
SELECT * FROM w WHERE rank <= 3 UNION ALL SELECT * FROM c WHERE rank <= 3"""

FACTOR_BANDS_SQL = f"""WITH {STATS_CTE}, {RT_CTE}
SELECT s.region,
  CASE WHEN intensidad < 0.3 THEN 'low' WHEN intensidad < 0.6 THEN 'medium' ELSE 'high' END AS banda_covid,
  CASE WHEN anomalia > 1 THEN 'hot' WHEN anomalia < -1 THEN 'cold' WHEN anomalia IS NOT NULL THEN 'normal' END
    AS banda_temp,
  intensidad > 0.6 AS alerta_covid, coalesce(anomalia > 1, false) AS alerta_temp
FROM rcs s LEFT JOIN rt USING (region)"""

REGION_FACTOR_EXPORT_SQL = f"""WITH {STATS_CTE}, {RT_CTE}
SELECT s.region, round(100.0 * intensidad, 1) AS intensidad_pct, casos,
  round(coalesce(anomalia, 0.0), 2) AS anomalia, round(coalesce(temp_actual, 0.0), 1) AS temp_actual, impacto
FROM rcs s LEFT JOIN rt USING (region)"""

OFFICE_COORDINATES_SQL = f"""WITH {APPS_CTE},
ar AS (SELECT application_id, coalesce(o.region, 'LIMA') AS region FROM apps LEFT JOIN offices o
  ON apps.IdOficinaDesembolso = o.office_id),
lima AS (SELECT lat AS llat, lon AS llon FROM regions WHERE region = 'LIMA' LIMIT 1)
SELECT application_id, ar.region,
  CASE WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN r.lat ELSE llat END AS lat,
  CASE WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN r.lon ELSE llon END AS lon
FROM ar LEFT JOIN regions r ON ar.region = r.region, lima"""

RESOLVE_EXTERNAL_FACTORS_SQL = f"""WITH {APPS_CTE}, {INTENSITY_CTE}, {LATEST_CTE},
ar AS (SELECT application_id,
  CASE WHEN {STRIP.format('upper(departamento)')} <> '' THEN {STRIP.format('upper(departamento)')}
       ELSE coalesce(o.region, 'LIMA') END AS region
  FROM apps LEFT JOIN offices o ON apps.IdOficinaDesembolso = o.office_id AND apps.IdOficinaDesembolso <> 0)
SELECT application_id, ar.region, coalesce(rcix.intensity, 0.3) AS covid_intensity, anomalia AS temperatura_anomalia
FROM ar LEFT JOIN rcix ON ar.region = rcix.region, la"""

LOAD_CASE_REPORTS_SQL = f"""SELECT DEPARTAMENTO, FECHA_RESULTADO, EDAD, SEXO, {_case_date('FECHA_RESULTADO')} AS fecha
FROM case_reports"""


def _month(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{6}}') THEN CAST(try_strptime({c}, '%Y%m') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%Y') AS DATE) END")


LOAD_TEMPERATURE_SQL = f"""SELECT reading_id, estacion, AnioMes, CASE WHEN isnan(TempDiff) THEN NULL ELSE TempDiff END
  AS TempDiff, {_month('AnioMes')} AS mes FROM temperature_readings"""

# --- loan preparation and fuzzy scoring of loans --------------------------------------

PREPARED_CTE = f"""{DEDUP_CTE}, {GLOBAL_FACTORS_CTE},
st AS (SELECT min(MaxMontoInterno) AS lo, max(MaxMontoInterno) AS hi,
  quantile_cont(ScoreOriginacionMicro, 0.5) AS m1, quantile_cont(Score_Sobreendeudamiento, 0.5) AS m2 FROM dd),
pl AS (
  SELECT loan_id, monto, SalarioNormalizado, {_ratio('monto', 'SalarioNormalizado')} AS ratio_deuda_ingreso,
    (MaxMontoInterno - lo) / (hi - lo + 1e-5) AS MaxMontoInterno_normalizado,
    CAST(year({_grant_date('fechaotorgamiento')}) AS INTEGER) AS anio,
    CAST(month({_grant_date('fechaotorgamiento')}) AS INTEGER) AS mes,
    coalesce(CAST(ScoreOriginacionMicro AS DOUBLE), m1) AS ScoreOriginacionMicro,
    coalesce(CAST(Score_Sobreendeudamiento AS DOUBLE), m2) AS Score_Sobreendeudamiento,
    coalesce(iAntiguedadBancarizado, 0) AS iAntiguedadBancarizado,
    {_marital('EstadoCivil')} AS EstadoCivil, Class_202309FM, covid_intensity, temperatura_anomalia,
    IdOficinaDesembolso, AtrasoMaximo_202309FM
  FROM dd, st, gf WHERE Class_202309FM IN (0, 1))"""

PREPARE_LOAN_DATASET_SQL = f"""WITH {PREPARED_CTE}
SELECT loan_id, monto, SalarioNormalizado, ratio_deuda_ingreso, MaxMontoInterno_normalizado, anio, mes,
  ScoreOriginacionMicro, Score_Sobreendeudamiento, iAntiguedadBancarizado, EstadoCivil, Class_202309FM,
  covid_intensity, temperatura_anomalia FROM pl"""

SCORED_LOANS_CTE = f"""{PREPARED_CTE}, {fuzzy_ctes('pl', 'loan_id')},
sl AS (SELECT pl.*, fz.score, fz.rule_fired, {_band('fz.score')} AS band FROM pl JOIN fz USING (loan_id))"""

FUZZY_SCORE_LOANS_SQL = f"""WITH {SCORED_LOANS_CTE}
SELECT loan_id, score AS score_riesgo_difuso, rule_fired FROM sl"""

FUZZY_BAND_DEFAULT_RATE_SQL = f"""WITH {SCORED_LOANS_CTE}
SELECT band AS interpretacion_difusa, count(*) AS n, count(*) FILTER (WHERE Class_202309FM = 0) AS n_mora,
  count(*) FILTER (WHERE Class_202309FM = 0) / count(*) AS tasa_mora, avg(score) AS score_medio
FROM sl GROUP BY band"""

REGION_RISK_PROFILE_SQL = f"""WITH {SCORED_LOANS_CTE}
SELECT coalesce(o.region, 'LIMA') AS region, count(*) AS n, sum(monto) AS monto_total,
  count(*) FILTER (WHERE Class_202309FM = 0) / count(*) AS tasa_mora, avg(score) AS score_medio
FROM sl LEFT JOIN offices o ON sl.IdOficinaDesembolso = o.office_id GROUP BY ALL"""

ARREARS_BY_BAND_SQL = f"""WITH {SCORED_LOANS_CTE}
SELECT band AS interpretacion_difusa,
  CASE WHEN AtrasoMaximo_202309FM BETWEEN 0 AND 15 THEN 'BAJO_RIESGO'
       WHEN AtrasoMaximo_202309FM BETWEEN 16 AND 60 THEN 'MEDIO_RIESGO'
       WHEN AtrasoMaximo_202309FM BETWEEN 61 AND 9999 THEN 'ALTO_RIESGO' END AS riesgo_atraso, count(*) AS n
FROM sl GROUP BY ALL"""

# --- feedback -----------------------------------------------------------------------

FEEDBACK_ACCURACY_SQL = """SELECT count(*) AS total, count(*) FILTER (WHERE correcto) AS correctas,
  count(*) - count(*) FILTER (WHERE correcto) AS incorrectas,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE correcto) / count(*) END AS accuracy
FROM feedback_log"""

FEEDBACK_DISTRIBUTION_SQL = """SELECT resultado_real, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM feedback_log) AS pct
FROM feedback_log GROUP BY resultado_real"""

FEEDBACK_CROSSTAB_SQL = """WITH c AS (SELECT prediccion_sistema, count(*) FILTER (WHERE resultado_real = 'ALTO_RIESGO') AS ALTO_RIESGO,
  count(*) FILTER (WHERE resultado_real = 'BAJO_RIESGO') AS BAJO_RIESGO,
  count(*) FILTER (WHERE resultado_real = 'MEDIO_RIESGO') AS MEDIO_RIESGO, count(*) AS "All"
  FROM feedback_log GROUP BY prediccion_sistema)
SELECT * FROM c UNION ALL
SELECT 'All', sum(ALTO_RIESGO), sum(BAJO_RIESGO), sum(MEDIO_RIESGO), sum("All") FROM c"""

RETRAIN_DECISION_SQL = f"""WITH a AS ({FEEDBACK_ACCURACY_SQL})
SELECT total >= 50 AND coalesce(accuracy < 75, false) AS reentrenar, total, accuracy FROM a"""

RETRAIN_DATASET_SQL = """SELECT id_evaluacion, prediccion_sistema, resultado_real, correcto, monto, datos_cliente
FROM feedback_log WHERE (SELECT count(*) FROM feedback_log) >= 50"""

FEEDBACK_ACCURACY_BY_MONTH_SQL = """SELECT CAST(date_trunc('month', fecha_feedback) AS DATE) AS mes, count(*) AS total,
  count(*) FILTER (WHERE correcto) AS correctas, 100.0 * count(*) FILTER (WHERE correcto) / count(*) AS accuracy
FROM feedback_log GROUP BY ALL"""

EXPORT_FEEDBACK_SQL = "SELECT * FROM feedback_log"


def _console_code(c: str) -> str:
    s = STRIP.format(c)
    return (f"CASE WHEN channel = 'console' THEN (CASE WHEN {s} = '1' THEN 'BAJO_RIESGO' WHEN {s} = '2' "
            f"THEN 'MEDIO_RIESGO' WHEN {s} = '3' THEN 'ALTO_RIESGO' ELSE 'BAJO_RIESGO' END) ELSE {c} END")


RECORD_FEEDBACK_SQL = f"""SELECT submission_id,
  CASE WHEN id_evaluacion IS NULL OR id_evaluacion = '' THEN 'MANUAL_' || strftime(submitted_at, '%Y%m%d%H%M%S')
       ELSE id_evaluacion END AS id_evaluacion,
  coalesce(fecha_evaluacion, submitted_at) AS fecha_evaluacion, submitted_at AS fecha_feedback,
  {_console_code('prediccion')} AS prediccion_sistema, {_console_code('resultado')} AS resultado_real,
  {_console_code('prediccion')} = {_console_code('resultado')} AS correcto,
  coalesce(monto, 0.0) AS monto, coalesce(score_difuso, 0.0) AS score_difuso, coalesce(confianza, 0.0) AS confianza,
  coalesce(datos_entrada, '{{}}') AS datos_cliente
FROM outcome_reports"""

LOAD_APPLICATION_BATCH_SQL = f"WITH {APPS_CTE} SELECT application_id, received_at, monto, SalarioNormalizado, EstadoCivil, covid_intensity FROM apps"

LOAD_LOANS_SQL = "SELECT loan_id, " + ", ".join(LOAN_COLS) + " FROM loan_history"

HEAD_SAMPLE_SQL = "SELECT loan_id, monto, EstadoCivil, Class_202309FM FROM loan_history ORDER BY loan_id LIMIT 1000"

# --- profiles of the loan export ------------------------------------------------------

LOAN_EXPORT_TYPES = {"loan_id": "bigint", **LOAN_COLUMN_TYPES, "AtrasoMaximo_202309FM": "int"}
PROFILED = [c for c, t in LOAN_EXPORT_TYPES.items() if t in ("int", "double") and c != "loan_id"]


def _missing(c: str) -> str:
    t = LOAN_EXPORT_TYPES[c]
    return f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''})"


NULL_PROFILE_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_missing(c)} AS n_missing, count(*) AS n_rows FROM loan_history"
    for c in LOAN_EXPORT_TYPES) + """)
SELECT column_name, n_missing, round(100.0 * n_missing / n_rows, 2) AS pct,
  CAST(sum(n_missing) OVER () AS BIGINT) AS total_missing FROM m"""


def _profile(c: str) -> str:
    x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
    return (f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM loan_history")


NUMERIC_PROFILE_SQL = " UNION ALL ".join(_profile(c) for c in PROFILED)


REGION_FACTOR_TABLE_SQL = REGION_FACTOR_EXPORT_SQL

DEDUP_REPORT_SQL = f"""WITH {DEDUP_CTE}
SELECT (SELECT count(*) FROM loan_history) AS input_rows, (SELECT count(*) FROM dd) AS output_rows,
  (SELECT count(*) FROM loan_history) - (SELECT count(*) FROM dd) AS removed"""

LOADED_TYPES = {"loan_id": "bigint", **LOAN_COLUMN_TYPES}

LOAN_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ") AS n_missing, count(*) AS n_rows FROM loan_history"
    for c, t in LOADED_TYPES.items())

FEEDBACK_DRIFT_BY_CLASS_SQL = """SELECT CAST(date_trunc('month', fecha_feedback) AS DATE) AS mes, prediccion_sistema,
  count(*) AS total, count(*) FILTER (WHERE correcto) AS correctas,
  100.0 * count(*) FILTER (WHERE correcto) / count(*) AS accuracy
FROM feedback_log GROUP BY ALL"""

ATTACH_LOCAL_FACTORS_SQL = f"""WITH {PREPARED_CTE},
names AS (SELECT region FROM offices WHERE region IS NOT NULL UNION SELECT 'LIMA'),
dated AS (SELECT upper(DEPARTAMENTO) AS d, {_case_date('FECHA_RESULTADO')} AS f FROM case_reports),
per AS (SELECT region, year(f) AS anio, month(f) AS mes, count(*) AS casos
  FROM dated JOIN names ON contains(d, upper({STRIP.format('region')})) WHERE f IS NOT NULL GROUP BY ALL),
months AS (SELECT {_month('AnioMes')} AS m, avg(CASE WHEN isnan(TempDiff) THEN NULL ELSE TempDiff END) AS t
  FROM temperature_readings GROUP BY ALL),
known AS (SELECT * FROM months WHERE m IS NOT NULL AND t IS NOT NULL),
z AS (SELECT year(m) AS anio, month(m) AS mes, (t - (SELECT avg(t) FROM known)) / ((SELECT stddev_samp(t) FROM known) + 1e-5) AS z FROM known),
placed AS (SELECT pl.loan_id, coalesce(o.region, 'LIMA') AS region, anio, mes FROM pl LEFT JOIN offices o ON pl.IdOficinaDesembolso = o.office_id)
SELECT loan_id, placed.region, placed.anio, placed.mes, coalesce(casos, 0) AS casos,
  coalesce(casos / (SELECT max(casos) FROM per), 0.0) AS covid_intensity, coalesce(z.z, 0.0) AS temperatura_anomalia
FROM placed LEFT JOIN per ON per.region = placed.region AND per.anio = placed.anio AND per.mes = placed.mes
LEFT JOIN z ON z.anio = placed.anio AND z.mes = placed.mes"""

WATCHED = ["monto", "PlazoReal", "TasaEfectiva", "SalarioNormalizado", "EdadDesembolsoNormalizada", "Dependientes",
           "iAntiguedadBancarizado", "ScoreOriginacionMicro", "Score_Sobreendeudamiento", "MaxMontoInterno",
           "Bal_TotalActivosNormalizado", "NetoIngresosNegocioNormalizado", "LiquidezDisponibleNormalizado"]


def _values(source: str, month: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, {month} AS mes, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
                              f"ELSE CAST({c} AS DOUBLE) END AS x FROM {source}" for c in WATCHED)


INPUT_DRIFT_REPORT_SQL = f"""WITH {DEDUP_CTE}, {APPS_CTE},
ref AS ({_values('(SELECT * FROM dd WHERE Class_202309FM IN (0, 1))', 'NULL::DATE')}),
cur AS ({_values('(SELECT * FROM apps WHERE received_at IS NOT NULL)', "CAST(date_trunc('month', received_at) AS DATE)")}),
ranked AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS r,
  count(*) OVER (PARTITION BY feature) AS n FROM ref WHERE x IS NOT NULL),
cuts AS (SELECT feature, list(DISTINCT x) AS c FROM ranked, range(1, 10) t(k) WHERE r = (k * n + 9) // 10 GROUP BY feature),
binned AS (SELECT feature, mes, CASE WHEN x IS NULL THEN -1 ELSE len(list_filter(coalesce(c, []), lambda v: v < x)) END AS bin
  FROM (SELECT * FROM ref UNION ALL SELECT * FROM cur) LEFT JOIN cuts USING (feature)),
sizes AS (SELECT feature, mes, count(*) AS n FROM binned GROUP BY ALL),
cells AS (SELECT s.feature, s.mes, s.n, b.bin, greatest(0.0001, count(x.bin) / s.n) AS share, count(x.bin) AS k
  FROM sizes s CROSS JOIN range(-1, 10) b(bin)
  LEFT JOIN binned x ON x.feature = s.feature AND x.mes IS NOT DISTINCT FROM s.mes AND x.bin = b.bin
  GROUP BY s.feature, s.mes, s.n, b.bin)
SELECT q.feature, q.mes, q.n, 100.0 * sum(q.k) FILTER (WHERE q.bin = -1) / q.n AS pct_null,
  sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM cells q JOIN cells p ON p.feature = q.feature AND p.bin = q.bin AND p.mes IS NULL
WHERE q.mes IS NOT NULL GROUP BY q.feature, q.mes, q.n"""


def all_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
