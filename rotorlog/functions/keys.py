"""Column expressions that build and take apart the salted row key.

Row key layout:

    op_ms       epoch milliseconds of the operation start
    rev_op_ms   9223372036854775807 - op_ms, so that newer operations sort first
    salt        |java_string_hash(fleet_id + sn) rem num_salts|
    logical_key fleet_id|sn|rev_op_ms|id|offset
    row_key     salt as 2 big-endian bytes, then the UTF-8 bytes of logical_key

Everything here is a built-in Spark expression, so it runs inside the JVM and
stays in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorlog.schemas import NUM_BUCKETS, NUM_SALTS, SALTS_PER_BUCKET

LONG_MAX = 9223372036854775807
_TWO_32 = 4294967296
_TWO_31 = 2147483648

# Operation and event times: exactly yyyy-MM-ddTHH:mm:ss.SSS then Z, +HHMM or +HH:MM.
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fold(units: Column, number: Callable[[Column], Column]) -> Column:
    """The signed hash of an array of units; the sign is set at the fold's end, so that it runs once."""
    return F.aggregate(units, F.lit(0).cast("long"), lambda h, unit: (h * 31 + number(unit)) % _TWO_32,
                       lambda h: F.when(h >= _TWO_31, h - _TWO_32).otherwise(h))


def _hash_fold(hexed: Column, n_units: Column) -> Column:
    units = F.transform(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
    )
    return F.when(n_units == 0, F.lit(0).cast("long")).otherwise(_fold(units, lambda unit: unit))


def utf16_hex(s: Column | str) -> Column:
    """The string's UTF-16 code units as hex text, four digits per unit."""
    return F.hex(F.encode(_col(s), "UTF-16BE"))


def java_hash_of_utf16_hex(hexed: Column | str) -> Column:
    """Signed 32-bit Java ``String.hashCode`` from a string's :func:`utf16_hex`.

    Pass a column holding the hex text (not an expression), so that it is
    computed once per row rather than once per unit. The fold over units is a
    higher-order function; an unrolled arithmetic form was measured slower,
    because its generated code grows too large to be compiled well.
    """
    hexed = _col(hexed)
    return _hash_fold(hexed, (F.length(hexed) / 4).cast("int"))


def with_java_hash(df: DataFrame, source: Column | str, name: str) -> DataFrame:
    """Add ``name``: the Java ``String.hashCode`` of ``source`` (UTF-16 units, 31 * h + unit, wrapping).

    Characters outside the basic plane count as two units, as in Java. The
    fold runs in a long modulo 2^32, so it never overflows under ANSI mode.
    """
    text, hexed = f"_{name}_text", f"_{name}_utf16"
    # In plain ASCII text each character is one unit, which is read directly.
    found = F.when(F.octet_length(text) == F.length(text), _fold(F.split(text, ""), F.ascii)).otherwise(java_hash_of_utf16_hex(hexed))
    return df.withColumns({text: _col(source), hexed: utf16_hex(source)}).withColumn(name, found).drop(text, hexed)


def salt_of(hash_col: Column, num_salts: int = NUM_SALTS) -> Column:
    """``|h rem n|``: the remainder keeps the dividend's sign, then the sign is dropped."""
    if not 1 <= num_salts <= 32767:
        raise ValueError("num_salts must lie in 1..32767")
    return F.abs(hash_col % F.lit(num_salts)).cast("int")


def java_string_hash_py(text: str) -> int:
    """The same hash in Python, for computing one lookup's salt on the driver."""
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % _TWO_32
    return h - _TWO_32 if h >= _TWO_31 else h


def salt_py(text: str, num_salts: int = NUM_SALTS) -> int:
    h = java_string_hash_py(text)
    return abs(h - num_salts * int(h / num_salts))


def iso_millis(text: Column | str) -> Column:
    """Epoch milliseconds of a strict ISO-8601 time with millis and an offset, else null."""
    text = _col(text)
    with_colon = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    parsed = F.try_to_timestamp(with_colon, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    return F.when(text.rlike(ISO_MILLIS_PATTERN), F.unix_millis(parsed))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / 86400000).cast("int"))


def reversed_millis(op_ms: Column | str) -> Column:
    """Newest-first operation time: the largest long minus ``op_ms``."""
    return F.lit(LONG_MAX) - _col(op_ms)


def logical_key(fleet_id, sn, op_ms, ident, offset) -> Column:
    return F.concat(
        _col(fleet_id), F.lit("|"), _col(sn), F.lit("|"),
        reversed_millis(op_ms).cast("string"), F.lit("|"),
        _col(ident), F.lit("|"), _col(offset).cast("string"),
    )


def salt_bytes(salt: Column | str) -> Column:
    """A salt as two big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_col(salt)), 4, "0"))


def row_key(salt: Column | str, logical: Column | str) -> Column:
    return F.concat(salt_bytes(salt), _col(logical).cast("binary"))


def bucket_of(salt: Column | str, num_buckets: int = NUM_BUCKETS,
              salts_per_bucket: int = SALTS_PER_BUCKET) -> Column:
    """Pre-split range of a salt: range ``i`` starts at salt ``i * salts_per_bucket``."""
    return F.least(F.floor(_col(salt) / salts_per_bucket), F.lit(num_buckets - 1)).cast("int")


def key_salt(row_key_col: Column | str) -> Column:
    """Salt read back from the first two key bytes."""
    return F.conv(F.hex(F.substring(_col(row_key_col), 1, 2)), 16, 10).cast("int")


def key_text(row_key_col: Column | str) -> Column:
    """The logical key: the UTF-8 text after the two salt bytes."""
    rk = _col(row_key_col)
    return F.substring(rk, 3, 2147483647).cast("string")


def split_key(row_key_col: Column | str) -> Column:
    """The five ``|``-separated parts of the logical key of a row key."""
    return F.split(key_text(row_key_col), r"\|", -1)


def text_salt_key(salt: Column | str, logical: Column | str, width: int = 3) -> Column:
    """Older readable key: the salt zero-padded to ``width`` digits, a bar, the logical key."""
    return F.concat(F.format_string(f"%0{width}d", _col(salt)), F.lit("|"), _col(logical))


def entity_prefix(fleet_id: str, sn: str, num_salts: int = NUM_SALTS) -> bytes:
    """Row key prefix shared by every row of one aircraft."""
    salt = salt_py(fleet_id + sn, num_salts)
    return salt.to_bytes(2, "big") + f"{fleet_id}|{sn}|".encode("utf-8")
