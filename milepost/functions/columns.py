"""Scalar column operators.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation (higher-order functions such as
``transform`` run as interpreted expressions, still on the JVM).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# GeoJSON point as embedded in history records: type, a named CRS and [lon, lat].
GEOJSON_POINT_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("crs", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
    ])),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# Short CRS name written into every point (WGS 84).
POINT_CRS_NAME = "EPSG:4326"
# Decimal places kept for point coordinates.
POINT_DIGITS = 12

# Characters kept from a postmile label before it is read as a number:
# ASCII digits, the decimal point and a literal caret.
POSTMILE_STRIP_PATTERN = r"[^0-9.^]"

# An ISO date inside a piece of array text.
ISO_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_year(version) -> Column:
    """Calendar year of a snapshot date, as an int."""
    return F.year(_col(version))


def year_start(year: int) -> Column:
    """First day of ``year`` as a date literal (a range bound that reaches the scan)."""
    return F.lit(_dt.date(int(year), 1, 1))


def sort_versions(versions) -> Column:
    """Sort a list of dates (or of structs led by a date) ascending, repeats kept."""
    return F.sort_array(_col(versions))


def format_versions(versions) -> Column:
    """Render an array of dates as zero-padded ``YYYY-MM-DD`` strings, order kept."""
    return F.transform(_col(versions), lambda d: d.cast("string"))


def parse_version_list(text) -> Column:
    """Turn array text such as ``{2012-09-25,2012-10-04}`` into a sorted date list.

    The text is split on commas; from each piece the first ISO date is taken,
    pieces without one are dropped, and the dates are sorted ascending with
    repeats kept.
    """
    pieces = F.split(_col(text), ",")
    dates = F.transform(
        pieces,
        lambda p: F.try_to_date(F.nullif(F.regexp_extract(p, ISO_DATE_PATTERN, 1), F.lit("")), "yyyy-MM-dd"),
    )
    return F.sort_array(F.filter(dates, lambda d: d.isNotNull()))


def point_geojson(x, y, digits: int = POINT_DIGITS) -> Column:
    """GeoJSON ``Point`` struct of a longitude/latitude pair; null when either is null."""
    x, y = _col(x), _col(y)
    point = F.struct(
        F.lit("Point").alias("type"),
        F.struct(
            F.lit("name").alias("type"),
            F.struct(F.lit(POINT_CRS_NAME).alias("name")).alias("properties"),
        ).alias("crs"),
        F.array(F.round(x, digits), F.round(y, digits)).alias("coordinates"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), point)


def parse_geojson(text) -> Column:
    """Parse GeoJSON point text into the nested struct; null text stays null."""
    return F.from_json(_col(text), GEOJSON_POINT_TYPE)


def postmile_numeric(cal_pm) -> Column:
    """Numeric postmile of a label: ``R14.045`` gives 14.045, ``-1.5`` gives 1.5.

    Every character but ASCII digits, '.' and '^' is removed and the rest is
    read as decimal(12,3), rounding half up; anything that is not then a
    valid number, or needs more than nine integer digits, gives null.
    """
    stripped = F.regexp_replace(_col(cal_pm), POSTMILE_STRIP_PATTERN, "")
    return stripped.try_cast(T.DecimalType(12, 3))


def json_type(value) -> Column:
    """JSON type name of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(_col(value))
    return (F.when(F.is_variant_null(_col(value)), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


# Number types a variant may report; all are the same JSON type.
_VARIANT_NUMBER_TYPES = r"DECIMAL\(\d+,\d+\)|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT"


def _fitting_schemas(kind: T.DataType) -> str:
    """Pattern of the variant schemas that fit a column type; nulls fit every type."""
    if isinstance(kind, T.StructType):
        fitting = "OBJECT<.*"
    elif isinstance(kind, T.ArrayType):
        fitting = f"ARRAY<{_fitting_schemas(kind.elementType)}>"
    else:
        fitting = "STRING" if isinstance(kind, T.StringType) else _VARIANT_NUMBER_TYPES
    return f"(?:{fitting}|VOID)"


def _exact_schema(kind: T.DataType) -> str:
    """Pattern of the variant schema with exactly the fields of a column type, any of them null."""
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        exact = "OBJECT<" + ", ".join(f"{f.name}: {_exact_schema(f.dataType)}" for f in fields) + ">"
    elif isinstance(kind, T.ArrayType):
        exact = f"ARRAY<{_exact_schema(kind.elementType)}>"
    else:
        exact = {T.StringType: "STRING", T.IntegerType: "BIGINT"}.get(type(kind), _VARIANT_NUMBER_TYPES)
    return f"(?:{exact}|VOID)"


def fits_exactly(value: Column, kind: T.StructType) -> Column:
    """Whether a variant has exactly the fields of ``kind``, all of their types, so that it can be read at once."""
    return F.coalesce(F.schema_of_variant(value).rlike(rf"\A{_exact_schema(kind)}\z"), F.lit(False))


def fits_type(value: Column, kind: T.DataType, path: str = "$") -> Column:
    """Whether a variant has the JSON type of a column of type ``kind``, and so does all that it holds.

    ``path`` leads to the part of ``value`` that is meant.  A number fits an integer column if it is
    whole.  Missing values and nulls fit every type.  Lists hold strings or numbers.
    """
    part = value if path == "$" else F.try_variant_get(value, path, "variant")
    good = F.coalesce(F.schema_of_variant(part).rlike(rf"(?s)\A{_fitting_schemas(kind)}\z"), F.lit(True))
    if isinstance(kind, T.StructType):
        return reduce(Column.__and__, (fits_type(value, f.dataType, f"{path}.{f.name}") for f in kind.fields), good)
    if isinstance(kind, T.IntegerType):
        number = F.try_variant_get(value, path, "double")
        return good & (number.isNull() | F.coalesce(number == F.try_variant_get(value, path, "int"), F.lit(False)))
    return good


def document_body(doc_id: Column, years: Column) -> Column:
    """JSON text of a fresh document: ``_id`` and one ``{"properties": [...]}`` per year."""
    year_objects = F.transform_values(
        years, lambda _, props: F.to_variant_object(F.struct(props.alias("properties"))))
    top = F.map_concat(F.create_map(F.lit("_id"), doc_id.cast("variant")), year_objects)
    return F.to_json(top)


# A JSON text's parts: strings, numbers, and everything between them.
_JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def json_parts(text: Column) -> Column:
    """A JSON text cut into strings, numbers and what is between them."""
    return F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0))


def _exponent(text: Column, pattern: str) -> Column:
    """The exponent that ``pattern`` finds in a number's text, else 0.

    Casting an empty text would raise and catch an error for every number without an exponent.
    """
    return F.coalesce(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("int"), F.lit(0))


def _plain_number(text: Column) -> Column:
    """One spelling for each number: its significant digits and the place of the decimal point."""
    mantissa = F.regexp_replace(text, "^-|[eE].*$", "")
    exponent = _exponent(text, "[eE]([+-]?[0-9]+)")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    significant = F.ltrim(digits, F.lit("0"))
    point = (F.length(F.substring_index(mantissa, ".", 1)) - F.length(digits) + F.length(significant) + exponent)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(significant == "", F.lit("0"))
            .otherwise(F.concat(sign, F.rtrim(significant, F.lit("0")), F.lit("e"), point.cast("string"))))


def plain_decimal(number: Column) -> Column:
    """A number as its shortest text without an exponent: 62.267, 4, 0.0001."""
    text = F.abs(number).cast("double").cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = _exponent(text, "E(-?[0-9]+)")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    point = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    whole = F.greatest(point, F.lit(1))
    fraction = F.rtrim(F.substr(padded, whole + 1), F.lit("0"))
    return F.concat(F.when(number < 0, "-").otherwise(""), F.substr(padded, F.lit(1), whole),
                    F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))


def plain_json(value: Column) -> Column:
    """Text that two variants share exactly when they are the same JSON value.

    Key order, spacing, escapes and the spelling of numbers do not matter.
    """
    # Objects inside a variant keep their keys sorted.
    parts = json_parts(F.coalesce(F.to_json(value), F.lit("null")))
    return F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), _plain_number(p)).otherwise(p)), "")


# A history record list read back from JSON with every number as a double, so
# that values compare regardless of how a number was spelled.
RECORD_LIST_AS_NUMBERS = (
    "array<struct<name:string,cal_pm:string,abs_pm:double,latitude_4269:string,longitude_4269:string,"
    "lanes:double,segment_length:string,freeway:double,direction:string,vdstype:string,district:double,"
    "versions:array<string>,geojson:struct<type:string,crs:struct<type:string,properties:struct<name:string>>,"
    "coordinates:array<double>>>>"
)

def _json_shape(value: Column) -> Column:
    """Variant schema with every number type spelled NUMBER."""
    return F.regexp_replace(F.schema_of_variant(value), _VARIANT_NUMBER_TYPES, "NUMBER")


# Fields of a history record; others are compared as JSON text.
_RECORD_FIELDS = ("name", "cal_pm", "abs_pm", "latitude_4269", "longitude_4269", "lanes", "segment_length",
                  "freeway", "direction", "vdstype", "district", "versions", "geojson")


def _record_keys(value: Column) -> Column:
    records = F.try_variant_get(value, "$", "array<map<string,variant>>")
    return F.transform(records, lambda r: F.array_sort(F.map_keys(r)))


def _other_fields(value: Column) -> Column:
    records = F.try_variant_get(value, "$", "array<map<string,variant>>")
    known = F.array(*[F.lit(f) for f in _RECORD_FIELDS])
    return F.transform(records, lambda r: F.to_json(F.map_filter(r, lambda k, _: ~F.array_contains(known, k))))


def same_record_lists(left: Column, right: Column) -> Column:
    """Whether two variant record lists hold the same JSON value.

    Order inside the list matters; object key order and number spelling do
    not.  The lists must have the same shape (JSON types, keys of every
    record) and equal values once numbers are read as doubles.
    """
    typed_l = F.try_variant_get(left, "$", RECORD_LIST_AS_NUMBERS)
    typed_r = F.try_variant_get(right, "$", RECORD_LIST_AS_NUMBERS)
    return F.coalesce(
        (F.to_json(left) == F.to_json(right))
        | ((_json_shape(left) == _json_shape(right))
           & _record_keys(left).eqNullSafe(_record_keys(right))
           & _other_fields(left).eqNullSafe(_other_fields(right))
           & typed_l.isNotNull()
           & typed_l.eqNullSafe(typed_r)),
        F.lit(False))
