"""Landing-zone JSON lines: pick files, parse against bronze, rescue misfits, infer new fields.

A landing zone is seen as a DataFrame of lines with ``file_path``,
``arrived_at`` and ``line`` (``line_no`` optional).  Real files give one with
:func:`read_landing_files`; a table of landed lines is one already.

Each line is parsed once into a VARIANT.  A field fits its bronze type when
its JSON value has that shape (an integer for bigint, any number for double,
true/false for boolean, an ISO-8601 string for timestamp, anything for
string).  A value that does not fit is set to null and kept, with its original
JSON type, in ``_rescue_data``; a line that is not a JSON object gives null
fields and ``{"_raw_line": line}``.  Nothing of the input text is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleansing import strip_unicode_space

RESCUE_COLUMN = "_rescue_data"
INGESTED_AT = "ingestion_timestamp"
RAW_LINE_KEY = "_raw_line"
# Spark's own column for unparseable records is never taken as a data field.
CORRUPT_RECORD = "_corrupt_record"
# Fields whose type is fixed whatever the values look like.
TYPE_HINTS = {"event_timestamp": "timestamp"}


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the JSON files under ``path`` with their file and arrival time."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"),
                    F.col("value").alias("line")))


def first_upload_times(lines: DataFrame) -> DataFrame:
    """Each file path with the time of its earliest upload."""
    return lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))


def first_uploads(lines: DataFrame) -> DataFrame:
    """Lines of each file path's earliest upload; later uploads of a path are ignored.

    One small aggregate per file, then a semi-join back on (path, arrival).
    """
    return lines.join(first_upload_times(lines), ["file_path", "arrived_at"], "left_semi")


def write_landing_files(lines: DataFrame, folder: str) -> None:
    """Lay lines out as the files they came from, under ``folder``; files of the same path are replaced.

    ``folder`` must be storage that all executors reach, as a path or URI.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        current, stream = None, None
        for batch in batches:
            for path, part in batch.groupby("file_path", sort=False):
                if path != current:
                    if stream:
                        stream.close()
                    target = f"{base}/{path.lstrip('/')}"
                    store.create_dir(target.rsplit("/", 1)[0])
                    current, stream = path, store.open_output_stream(target)
                stream.write("".join(f"{line}\n" for line in part["line"]).encode())
        if stream:
            stream.close()
        yield from ()

    (lines.repartition("file_path").sortWithinPartitions("file_path", "line_no").select("file_path", "line")
     .mapInPandas(write, "file_path string").write.format("noop").mode("overwrite").save())


def non_blank(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.filter(strip_unicode_space(F.col(line_col)) != F.lit(""))


def _fields(line_col: str) -> Column:
    """Top-level fields of a line that is one JSON object, as map<string, variant>; null otherwise.

    The line is read as the only element of an array, because a bare object
    would be accepted with any text after it.
    """
    return F.expr(f"""get(get(filter(array(try_variant_get(
        try_parse_json(concat('[', `{line_col}`, ']')), '$', 'array<map<string,variant>>')),
        elements -> size(elements) = 1), 0), 0)""")


def _kind(v: Column) -> Column:
    """JSON shape of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.call_function("schema_of_variant", v)


def _as(v: Column, type_name: str) -> Column:
    return F.call_function("variant_get", v, F.lit("$"), F.lit(type_name))


def typed_value(v: Column, data_type: T.DataType, kind: Column | None = None) -> Column:
    """The value of variant ``v`` as ``data_type``, or null when it does not fit.

    ``kind`` is the value's JSON shape if already computed.
    """
    kind = _kind(v) if kind is None else kind
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if isinstance(data_type, T.LongType):
        return F.when(kind == "BIGINT", _as(v, "bigint"))
    if isinstance(data_type, T.IntegerType):
        return F.when(kind == "BIGINT", F.call_function("try_variant_get", v, F.lit("$"), F.lit("int")))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(number, _as(v, "double")).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.when(kind == "BOOLEAN", _as(v, "boolean"))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        # A time alone would be completed with today's date.
        text = F.when(kind == "STRING", _as(v, "string"))
        return F.when(text.rlike(r"^\s*\d{4,}-\d"), text.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return F.when(kind != "VOID", _as(v, "string"))
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(data_type.simpleString()))


def parse_order_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                      keep: tuple[str, ...] = (), flag_whole_line: bool = False) -> DataFrame:
    """Typed order fields of each line, plus ``_rescue_data``.

    ``schema`` lists the fields to extract (bronze order fields and any added
    ones).  Fields of a line that are not in ``schema`` are not rescued.
    ``keep`` names input columns to carry along.

    The work is staged in projections that each compute a value once: the
    parsed object, then each field's raw value and JSON shape, then typed
    values and misfit flags, then the rescue object.
    """
    fields = [f for f in schema.fields if f.name not in (RESCUE_COLUMN, INGESTED_AT)]
    raw = {f.name: f"_raw{i}" for i, f in enumerate(fields)}
    kind = {f.name: f"_kind{i}" for i, f in enumerate(fields)}
    bad = {f.name: f"_bad{i}" for i, f in enumerate(fields)}
    parsed = lines.select(*keep, F.col(line_col).alias("_line"), _fields(line_col).alias("_m"))
    with_raw = parsed.select(*keep, "_line", "_m", *[
        F.try_element_at(F.col("_m"), F.lit(f.name)).alias(raw[f.name]) for f in fields])
    with_kind = with_raw.select("*", *[_kind(F.col(raw[f.name])).alias(kind[f.name]) for f in fields])
    typed = with_kind.select("*", *[
        typed_value(F.col(raw[f.name]), f.dataType, F.col(kind[f.name])).alias(f.name) for f in fields])
    flagged = typed.select("*", *[
        (F.col(raw[f.name]).isNotNull() & (F.col(kind[f.name]) != "VOID") & F.col(f.name).isNull())
        .alias(bad[f.name]) for f in fields])
    rescued = [F.when(F.col(bad[f.name]), F.struct(F.lit(f.name).alias("k"), F.col(raw[f.name]).alias("v")))
               for f in fields]
    field_rescue = F.map_from_entries(F.array_compact(F.array(*rescued)))
    rescue = (F.when(F.col("_m").isNull(), F.to_json(F.create_map(F.lit(RAW_LINE_KEY), F.col("_line"))))
              .when(F.size(field_rescue) > 0, F.to_json(field_rescue)))
    flags = [F.col("_m").isNull().alias("_whole_line")] if flag_whole_line else []
    return flagged.select(*keep, *[F.col(f.name) for f in fields], rescue.alias(RESCUE_COLUMN), *flags)


def field_observations(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per (line, top-level field) of lines that are JSON objects.

    Columns: the ``keep`` columns, ``field_name``, ``kind`` (JSON shape) and
    ``present_non_null``.
    """
    return (lines.select(*keep, F.explode(_fields(line_col)).alias("field_name", "v"))
            .select(*keep, "field_name", _kind(F.col("v")).alias("kind"))
            .withColumn("present_non_null", F.col("kind") != "VOID"))


def _inferred_type(field: Column) -> Column:
    """Type from the shapes seen: integers bigint, numbers double, true/false
    boolean, anything with a string (or mixed) string, only nulls string."""
    hinted = F.lit(None).cast("string")
    for name, type_name in TYPE_HINTS.items():
        hinted = F.when(field == name, F.lit(type_name)).otherwise(hinted)
    inferred = (F.when(F.col("n_other") > 0, "string")
                .when((F.col("n_bool") > 0) & (F.col("n_int") + F.col("n_frac") == 0), "boolean")
                .when(F.col("n_bool") > 0, "string")
                .when(F.col("n_frac") > 0, "double")
                .when(F.col("n_int") > 0, "bigint")
                .otherwise("string"))
    return F.coalesce(hinted, inferred)


def _shape_counts() -> list[Column]:
    k = F.col("kind")
    return [F.count_if(k == "BIGINT").alias("n_int"),
            F.count_if(k.isin("DOUBLE", "FLOAT") | k.startswith("DECIMAL")).alias("n_frac"),
            F.count_if(k == "BOOLEAN").alias("n_bool"),
            F.count_if(~(k.isin("BIGINT", "DOUBLE", "FLOAT", "BOOLEAN", "VOID") | k.startswith("DECIMAL")))
            .alias("n_other")]


def infer_landing_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per top-level field: inferred type, lines holding a non-null value, first such file."""
    obs = field_observations(non_blank(lines, line_col), line_col)
    return (obs.groupBy("field_name")
            .agg(*_shape_counts(),
                 F.count_if("present_non_null").alias("non_null_lines"),
                 F.min(F.when(F.col("present_non_null"), F.col("file_path"))).alias("first_file"))
            .filter(F.col("field_name") != CORRUPT_RECORD)
            .select("field_name", _inferred_type(F.col("field_name")).alias("data_type"),
                    "non_null_lines", "first_file"))


def schema_drift(lines: DataFrame, known_columns, line_col: str = "line") -> DataFrame:
    """Fields of landed lines that bronze lacks, with first arrival, file and line count."""
    known = list(known_columns) + [CORRUPT_RECORD]
    obs = (field_observations(non_blank(lines, line_col), line_col, keep=("file_path", "arrived_at"))
           .filter(~F.col("field_name").isin(known)))
    first = F.min(F.struct("arrived_at", "file_path"))
    return (obs.groupBy("field_name")
            .agg(*_shape_counts(), first.alias("first"), F.count(F.lit(1)).alias("lines"))
            .select("field_name", _inferred_type(F.col("field_name")).alias("data_type"),
                    F.col("first.arrived_at").alias("first_arrival"),
                    F.col("first.file_path").alias("first_file"), "lines"))


def new_fields(lines: DataFrame, known_columns, line_col: str = "line") -> DataFrame:
    """Fields absent from ``known_columns``, in order of first appearance
    (smallest file path, then line number), with their inferred type."""
    known = list(known_columns) + [CORRUPT_RECORD]
    keep = ("file_path", "line_no") if "line_no" in lines.columns else ("file_path",)
    obs = (field_observations(non_blank(lines, line_col), line_col, keep=keep)
           .filter(~F.col("field_name").isin(known)))
    first = F.min(F.struct(*keep))
    return (obs.groupBy("field_name")
            .agg(*_shape_counts(), first.alias("first"))
            .select("field_name", _inferred_type(F.col("field_name")).alias("data_type"),
                    F.col("first").alias("first_seen")))


def widen_schema(schema: T.StructType, added: list[tuple[str, str]]) -> T.StructType:
    """``schema`` followed by the added (name, type) fields; existing types never change."""
    present = set(schema.fieldNames())
    fields = list(schema.fields)
    for name, type_name in added:
        if name not in present and name != CORRUPT_RECORD:
            fields.append(T.StructField(name, T._parse_datatype_string(type_name), True))
            present.add(name)
    return T.StructType(fields)


def added_fields(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> list[tuple[str, str]]:
    """New fields of ``lines`` with their types, in order of first appearance.

    The result has one entry per new field name, so it is small whatever the
    number of lines.
    """
    rows = new_fields(lines, schema.fieldNames(), line_col).orderBy("first_seen").collect()
    return [(r["field_name"], r["data_type"]) for r in rows]


def order_fields_schema(bronze_schema: T.StructType) -> T.StructType:
    """Bronze schema without the ingestion columns: the fields a landing line carries."""
    return T.StructType([f for f in bronze_schema.fields if f.name not in (INGESTED_AT, RESCUE_COLUMN)])


def bronze_rows(parsed: DataFrame, schema: T.StructType, ingested_at: Column | None = None) -> DataFrame:
    """Parsed lines in bronze column order: order fields, ingestion time, rescue, added fields."""
    base = [f.name for f in schema.fields]
    extra = [c for c in parsed.columns if c not in base and c not in (INGESTED_AT, RESCUE_COLUMN)]
    clock = F.current_timestamp() if ingested_at is None else ingested_at
    cols = []
    for name in base:
        if name == INGESTED_AT:
            cols.append(clock.alias(INGESTED_AT))
        elif name in parsed.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(schema[name].dataType).alias(name))
    return parsed.select(*cols, *extra)


def ingest_landed_lines(lines: DataFrame, bronze_schema: T.StructType,
                        ingested_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows for a batch of landed lines.

    Each file path is taken once, with its earliest upload; blank lines are
    skipped; fields absent from bronze become new columns of their inferred
    type, after the bronze columns.
    """
    picked = non_blank(first_uploads(lines))
    added = added_fields(picked, order_fields_schema(bronze_schema))
    wide = widen_schema(order_fields_schema(bronze_schema), added)
    parsed = parse_order_lines(picked, wide, keep=keep)
    out = bronze_rows(parsed, bronze_schema, ingested_at)
    return out.select(*bronze_schema.fieldNames(), *[n for n, _ in added], *keep)


def rescued_lines(lines: DataFrame, bronze_schema: T.StructType) -> DataFrame:
    """Landed lines that are not JSON objects or hold a value that does not fit bronze."""
    keep = ("file_path", "line_no", "arrived_at")
    parsed = parse_order_lines(non_blank(lines), order_fields_schema(bronze_schema), keep=keep,
                               flag_whole_line=True)
    # Selecting rows by exploding a one-element array (null when nothing was
    # rescued) keeps the optimiser from copying the whole rescue expression
    # into a pushed-down filter, which would evaluate it twice per line.
    row = F.struct(*[F.col(c) for c in keep], F.col("_whole_line").alias("whole_line"),
                   F.col(RESCUE_COLUMN).alias("rescued"))
    picked = F.when(F.col(RESCUE_COLUMN).isNotNull(), F.array(row))
    return parsed.select(F.explode(picked).alias("r")).select("r.*")
