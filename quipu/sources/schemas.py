"""Column names, types and fixed vocabularies of the service's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 model columns of the loan export, in export order, with their types.
LOAN_COLUMN_TYPES: dict[str, str] = {
    "PlazoReal": "int",
    "monto": "double",
    "Saldo": "double",
    "TasaEfectiva": "double",
    "fechaotorgamiento": "string",
    "SalarioNormalizado": "double",
    "EdadDesembolsoNormalizada": "int",
    "EstadoCivil": "string",
    "Sexo": "int",
    "Dependientes": "int",
    "NivelInstruccion": "int",
    "Ocupacion": "string",
    "MaxMontoInterno": "double",
    "iAntiguedadBancarizado": "int",
    "ScoreOriginacionMicro": "int",
    "Score_Sobreendeudamiento": "int",
    "Bal_TotalActivosNormalizado": "double",
    "NetoIngresosNegocioNormalizado": "double",
    "LiquidezDisponibleNormalizado": "double",
    "SegmentoCartera": "int",
    "IdDestinoCredito": "int",
    "apoyogobierno": "int",
    "IdOficinaDesembolso": "int",
    "Class_202309FM": "int",
}
LOAN_COLUMNS: list[str] = list(LOAN_COLUMN_TYPES)
LABEL = "Class_202309FM"
ARREARS = "AtrasoMaximo_202309FM"

# The 20 fields of one scoring request (17 required, 3 optional with defaults).
REQUEST_REQUIRED: dict[str, str] = {
    "monto": "double",
    "PlazoReal": "int",
    "TasaEfectiva": "double",
    "EdadDesembolsoNormalizada": "int",
    "SalarioNormalizado": "double",
    "Dependientes": "int",
    "EstadoCivil": "string",
    "Sexo": "int",
    "iAntiguedadBancarizado": "int",
    "MaxMontoInterno": "double",
    "ScoreOriginacionMicro": "int",
    "Score_Sobreendeudamiento": "int",
    "Bal_TotalActivosNormalizado": "double",
    "NetoIngresosNegocioNormalizado": "double",
    "LiquidezDisponibleNormalizado": "double",
    "SegmentoCartera": "int",
    "apoyogobierno": "int",
}
REQUEST_OPTIONAL: dict[str, tuple[str, object]] = {
    "NivelInstruccion": ("int", 4),
    "covid_intensity": ("double", 0.3),
    "temperatura_anomalia": ("double", 0.0),
}

CASE_COLUMN_TYPES: dict[str, str] = {
    "DEPARTAMENTO": "string",
    "FECHA_RESULTADO": "string",
    "EDAD": "int",
    "SEXO": "string",
}

TEMPERATURE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("estacion", T.StringType()),
        T.StructField("AnioMes", T.StringType()),
        T.StructField("TempDiff", T.DoubleType()),
    ]
)

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("id_evaluacion", T.StringType()),
        T.StructField("fecha_evaluacion", T.TimestampNTZType()),
        T.StructField("fecha_feedback", T.TimestampNTZType()),
        T.StructField("prediccion_sistema", T.StringType()),
        T.StructField("resultado_real", T.StringType()),
        T.StructField("correcto", T.BooleanType()),
        T.StructField("monto", T.DoubleType()),
        T.StructField("score_difuso", T.DoubleType()),
        T.StructField("confianza", T.DoubleType()),
        T.StructField("datos_cliente", T.StringType()),
    ]
)

# Decision classes of the service, from lowest to highest risk.
LOW, MEDIUM, HIGH = "BAJO_RIESGO", "MEDIO_RIESGO", "ALTO_RIESGO"
RISK_CLASSES = [LOW, MEDIUM, HIGH]

# Recommendation shown with each decision class.
RECOMMENDATIONS: dict[str, str] = {
    LOW: "APROBACIÓN RECOMENDADA - Cliente de bajo riesgo",
    MEDIUM: "REQUIERE ANÁLISIS ADICIONAL - Considerar garantías o condiciones especiales",
    HIGH: "RECHAZO RECOMENDADO - Cliente de alto riesgo",
}
RECOMMENDATION_UNKNOWN = "Requiere evaluación manual"

# English marital values of the loan export and their scoring codes; all else is OTRO.
MARITAL_RECODE: dict[str, str] = {
    "MARRIED": "CASADO",
    "SINGLE": "SOLTERO",
    "DIVORCED": "DIVORCIADO",
    "COHABITING": "CONVIVIENTE",
    "WIDOWED": "VIUDO",
}
MARITAL_OTHER = "OTRO"


def spark_type(name: str) -> T.DataType:
    return {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
            "bigint": T.LongType()}[name]


def loan_schema(with_id: bool = True) -> T.StructType:
    fields = [T.StructField("loan_id", T.LongType())] if with_id else []
    fields += [T.StructField(c, spark_type(t)) for c, t in LOAN_COLUMN_TYPES.items()]
    return T.StructType(fields)
