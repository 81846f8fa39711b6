"""Declared shapes of the source tables, the warehouse tables and the four traceability stages.

Every table is read with a declared schema, never an inferred one. The four-stage hospital preset
below fixes what the marts show their readers: stage labels, event-key prefixes and which column
becomes the event's document or patient reference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns every source fact table shares, in order, before its two own columns.
SHARED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.LongType()),
    ("insumo_codigo", T.StringType()),
    ("insumo_nombre", T.StringType()),
    ("fecha", T.DateType()),
    ("cantidad", T.DecimalType(12, 2)),
    ("unidad", T.StringType()),
)
CURSOR = "updated_at"
KEY = "id"
INGESTED_AT = "_ingested_at"
BATCH_ID = "_batch_id"
# Columns a row must carry to be loadable; anything else may be null.
REQUIRED_COLUMNS: tuple[str, ...] = ("id", "insumo_codigo", "fecha", "cantidad", "updated_at")


@dataclass(frozen=True)
class TableSpec:
    """A source table: its name and its two own text columns."""

    name: str
    own_columns: tuple[str, str]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in SHARED_COLUMNS] + list(self.own_columns) + [CURSOR]

    @property
    def raw_columns(self) -> list[str]:
        return self.columns + [INGESTED_AT, BATCH_ID]

    @property
    def source_schema(self) -> T.StructType:
        fields = [T.StructField(c, t, True) for c, t in SHARED_COLUMNS]
        fields += [T.StructField(c, T.StringType(), True) for c in self.own_columns]
        fields.append(T.StructField(CURSOR, T.TimestampType(), True))
        return T.StructType(fields)

    @property
    def raw_schema(self) -> T.StructType:
        fields = []
        for f in self.source_schema.fields:
            dtype = T.DoubleType() if f.name == "cantidad" else f.dataType
            fields.append(T.StructField(f.name, dtype, True))
        fields.append(T.StructField(INGESTED_AT, T.TimestampType(), True))
        fields.append(T.StructField(BATCH_ID, T.StringType(), True))
        return T.StructType(fields)

    @property
    def compared_columns(self) -> list[str]:
        """Business columns whose change makes a new version (cursor and lineage excluded)."""
        return [c for c, _ in SHARED_COLUMNS if c != KEY] + list(self.own_columns)


@dataclass(frozen=True)
class StageSpec:
    """How one source table becomes a stage of the event chain."""

    table: TableSpec
    stage: str
    key_prefix: str
    document_column: str
    patient_column: str | None = None


@dataclass(frozen=True)
class IndicatorSpec:
    """A monthly ratio of two stage totals, stored with its written definition."""

    name: str
    numerator: str
    denominator: str
    definition: str


COMPRAS = TableSpec("compras", ("proveedor", "nro_comprobante"))
ENTREGAS = TableSpec("entregas_farmacia", ("sector_destino", "nro_remito"))
HC = TableSpec("hc_registros", ("nro_historia", "profesional"))
FACTURACION = TableSpec("facturacion", ("nro_factura", "obra_social"))

SOURCE_TABLES: tuple[TableSpec, ...] = (COMPRAS, ENTREGAS, HC, FACTURACION)
TABLES_BY_NAME: dict[str, TableSpec] = {t.name: t for t in SOURCE_TABLES}

# The four stages in chain order: purchase, pharmacy dispensing, clinical chart, billing.
STAGES: tuple[StageSpec, ...] = (
    StageSpec(COMPRAS, "compra", "compra-", "nro_comprobante"),
    StageSpec(ENTREGAS, "entrega_farmacia", "entrega-", "nro_remito"),
    StageSpec(HC, "hc", "hc-", "profesional", patient_column="nro_historia"),
    StageSpec(FACTURACION, "facturacion", "facturacion-", "nro_factura"),
)
STAGE_BY_LABEL: dict[str, StageSpec] = {s.stage: s for s in STAGES}


@dataclass(frozen=True)
class GapSpec:
    """Which stage plays which role in the gap mart, and the mismatch tolerance."""

    purchased: str = "compra"
    dispensed: str = "entrega_farmacia"
    charted: str = "hc"
    billed: str = "facturacion"
    tolerance: float = 0.001
    quantity_columns: dict[str, str] = field(
        default_factory=lambda: {
            "compra": "qty_compra",
            "entrega_farmacia": "qty_entrega",
            "hc": "qty_hc",
            "facturacion": "qty_facturacion",
        }
    )


GAP = GapSpec()

# Reasons a trail breaks, in the order they are tested; the first that holds wins.
REASONS: tuple[str, ...] = (
    "sin_entrega",
    "no_registrado_hc_ni_facturacion",
    "no_registrado_hc",
    "no_registrado_facturacion",
    "discrepancia",
    "completo",
)

INDICATORS: tuple[IndicatorSpec, ...] = (
    IndicatorSpec(
        "cobertura_hc",
        "qty_hc",
        "qty_entrega",
        "Cantidad registrada en la historia clinica dividida por la cantidad que entrego la "
        "farmacia en el mes, sumando todos los insumos. Mide la captura clinica, no la perdida "
        "fisica.",
    ),
    IndicatorSpec(
        "cobertura_facturacion",
        "qty_facturacion",
        "qty_entrega",
        "Cantidad facturada dividida por la cantidad que entrego la farmacia en el mes, sumando "
        "todos los insumos.",
    ),
)

# Warehouse bookkeeping tables.
INGEST_STATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("watermark", T.TimestampType(), True),
        T.StructField("last_batch_id", T.StringType(), True),
        T.StructField("last_ingested_at", T.TimestampType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
    ]
)
SOURCE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("captured_at", T.TimestampType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("codigo", T.StringType(), True),
        T.StructField("nombre", T.StringType(), True),
        T.StructField("unidad", T.StringType(), True),
        T.StructField("familia", T.StringType(), True),
    ]
)

EVENT_COLUMNS: tuple[str, ...] = (
    "evento_id",
    "trazabilidad_id",
    "stage",
    "insumo_codigo",
    "insumo_nombre",
    "fecha",
    "cantidad",
    "unidad",
    "documento",
    "origen_tabla",
    "origen_id",
    "paciente_ref",
)
GAP_COLUMNS: tuple[str, ...] = (
    "insumo_codigo",
    "insumo_nombre",
    "periodo",
    "qty_compra",
    "qty_entrega",
    "qty_hc",
    "qty_facturacion",
    "delta_compra_entrega",
    "delta_entrega_hc",
    "delta_entrega_facturacion",
    "motivo",
)
INDICATOR_COLUMNS: tuple[str, ...] = (
    "indicador",
    "periodo",
    "numerador",
    "denominador",
    "valor",
    "definicion",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("evento_id", T.StringType(), True),
        T.StructField("trazabilidad_id", T.StringType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("insumo_codigo", T.StringType(), True),
        T.StructField("insumo_nombre", T.StringType(), True),
        T.StructField("fecha", T.DateType(), True),
        T.StructField("cantidad", T.DoubleType(), True),
        T.StructField("unidad", T.StringType(), True),
        T.StructField("documento", T.StringType(), True),
        T.StructField("origen_tabla", T.StringType(), True),
        T.StructField("origen_id", T.LongType(), True),
        T.StructField("paciente_ref", T.StringType(), True),
        T.StructField("_built_at", T.TimestampType(), True),
    ]
)
GAP_SCHEMA = T.StructType(
    [
        T.StructField("insumo_codigo", T.StringType(), True),
        T.StructField("insumo_nombre", T.StringType(), True),
        T.StructField("periodo", T.DateType(), True),
        *[
            T.StructField(c, T.DoubleType(), True)
            for c in (
                "qty_compra",
                "qty_entrega",
                "qty_hc",
                "qty_facturacion",
                "delta_compra_entrega",
                "delta_entrega_hc",
                "delta_entrega_facturacion",
            )
        ],
        T.StructField("motivo", T.StringType(), True),
        T.StructField("_built_at", T.TimestampType(), True),
    ]
)
INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("indicador", T.StringType(), True),
        T.StructField("periodo", T.DateType(), True),
        T.StructField("numerador", T.DoubleType(), True),
        T.StructField("denominador", T.DoubleType(), True),
        T.StructField("valor", T.DoubleType(), True),
        T.StructField("definicion", T.StringType(), True),
        T.StructField("_built_at", T.TimestampType(), True),
    ]
)
# Published mart names and the sort order their files are written in.
MART_EVENTS = "insumo_evento"
MART_GAP = "trazabilidad_gap"
MART_INDICATORS = "indicador_cobertura"
MART_SORT = {
    MART_EVENTS: ("insumo_codigo", "fecha", "stage", "origen_id"),
    MART_GAP: ("insumo_codigo", "periodo"),
    MART_INDICATORS: ("indicador", "periodo"),
}
