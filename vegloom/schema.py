"""Schemas and column definitions for the survey data.

A *survey* is the plant inventory of one plot, a *taxon* a plant name and a *stratum* a
vegetation layer. An *observation* is one taxon in one stratum of one survey, with the survey's
attributes denormalised onto each row. Throughout the package, "first" means lowest ``src_seq``.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct_type(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Columns in source order: record ID, survey attributes, then the plant record.
SOURCE_TYPES: dict[str, DataType] = {
    "unique_id_sinp": StringType(),
    "numero_releve": StringType(),
    "observateurs": StringType(),
    "date_min": DateType(),
    "date_max": DateType(),
    "altitude_min": IntegerType(),
    "altitude_max": IntegerType(),
    "pente": DoubleType(),
    "exposition": StringType(),
    "roche_mere": StringType(),
    "topographie": StringType(),
    "type_humus": StringType(),
    "surface": DecimalType(10, 2),
    "recouvrement_litiere": IntegerType(),
    "recouvrement_solnu": IntegerType(),
    "strate_arboree_hauteur": DoubleType(),
    "strate_arboree_recouvrement": IntegerType(),
    "strate_arbustive_hauteur": DoubleType(),
    "strate_arbustive_recouvrement": IntegerType(),
    "strate_herbacee_hauteurmoyenne": DoubleType(),
    "strate_herbacee_recouvrement": IntegerType(),
    "strate_muscinale_recouvrementtotal": IntegerType(),
    "strate_muscinale_recouvrementsphaigne": IntegerType(),
    "type_releve": StringType(),
    "lb_nom": StringType(),
    "indice_abondance_dominance": StringType(),
    "strate_vegetation": StringType(),
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# The survey attributes shown in the report header, from the survey number to the protocol.
ATTRIBUTE_COLUMNS = SOURCE_COLUMNS[
    SOURCE_COLUMNS.index("numero_releve") : SOURCE_COLUMNS.index("lb_nom")
]

# Columns required to build a report.
REQUIRED_COLUMNS = (
    "unique_id_sinp",
    "numero_releve",
    "type_releve",
    "lb_nom",
    "indice_abondance_dominance",
    "strate_vegetation",
)

# Sentinel year for undated records in yearly aggregates.
UNDATED_YEAR = 0

OBSERVATIONS_SCHEMA = _build_struct_type({"src_seq": LongType(), **SOURCE_TYPES})

OBSERVATION_CHANGES_SCHEMA = _build_struct_type(
    {
        "change_id": LongType(),
        "op": StringType(),
        "changed_at": TimestampType(),
        "received_at": TimestampType(),
        "editor_id": LongType(),
        "src_seq": LongType(),
        **SOURCE_TYPES,
    }
)

EXTRACT_FILES_SCHEMA = _build_struct_type(
    {
        "file_id": LongType(),
        "file_name": StringType(),
        "received_at": TimestampType(),
        "content": StringType(),
    }
)
