"""Entity schemas and binding of DataFrames to them.

Every pipeline binds its inputs by column *name* before it uses them: a column
may be stored with a narrower numeric type (``int`` for ``balance``) and is then
widened, but a missing column or a narrowing cast (``double`` to ``bigint``) is
an error. Extra columns are kept in place. This mirrors binding a typed record
class to a table, without per-row object conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("accountId", T.StringType()),
        T.StructField("balance", T.LongType()),
    ]
)

RAW_ADDRESS = T.StructType(
    [
        T.StructField("addressId", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("addressId", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("streetNumber", T.IntegerType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

INVALID_ADDRESS = T.StructType(RAW_ADDRESS.fields + [T.StructField("reason", T.StringType())])

ACCOUNTS_ARRAY = T.ArrayType(ACCOUNT, containsNull=False)
ADDRESS_ARRAY = T.ArrayType(ADDRESS, containsNull=False)

ACCOUNT_STATS = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("numberAccounts", T.LongType()),
        T.StructField("totalBalance", T.LongType()),
        T.StructField("averageBalance", T.DoubleType()),
    ]
)

ACCOUNT_SUMMARY = T.StructType(
    CUSTOMER.fields
    + [T.StructField("accounts", ACCOUNTS_ARRAY)]
    + ACCOUNT_STATS.fields[1:]
)

CUSTOMER_DOCUMENT = T.StructType(
    CUSTOMER.fields
    + [
        T.StructField("accounts", ACCOUNTS_ARRAY),
        T.StructField("address", ADDRESS_ARRAY),
    ]
)


class SchemaMismatch(ValueError):
    """A table cannot be bound to an entity schema."""


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Type equality that ignores nullability flags."""
    return a.simpleString() == b.simpleString()


# Numeric types in the order in which a value can be widened without loss.
_NUMERIC_RANK = {
    T.ByteType: 0,
    T.ShortType: 1,
    T.IntegerType: 2,
    T.LongType: 3,
    T.FloatType: 4,
    T.DoubleType: 5,
}


def can_widen(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` converts to ``target`` without loss."""
    if same_type(source, target):
        return True
    if isinstance(source, T.NullType):
        return True
    s_rank = _NUMERIC_RANK.get(type(source))
    t_rank = _NUMERIC_RANK.get(type(target))
    if s_rank is not None and t_rank is not None:
        # long to float/double may lose digits; int to float as well.
        if isinstance(target, T.FloatType):
            return s_rank <= 1
        if isinstance(target, T.DoubleType):
            return s_rank <= 2 or isinstance(source, T.FloatType)
        return s_rank <= t_rank
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return can_widen(source.elementType, target.elementType)
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        by_name = {f.name: f.dataType for f in source.fields}
        return all(
            f.name in by_name and can_widen(by_name[f.name], f.dataType)
            for f in target.fields
        )
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, widening where needed.

    Raises :class:`SchemaMismatch` naming every missing or narrowing column.
    Columns of ``df`` that are not in ``schema`` are left untouched and in
    place; nested structs are rebuilt by field name.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    casts = {}
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
            continue
        source = present[field.name]
        if same_type(source, field.dataType):
            continue
        if not can_widen(source, field.dataType):
            problems.append(
                f"column {field.name!r} is {source.simpleString()}, "
                f"cannot widen to {field.dataType.simpleString()}"
            )
            continue
        casts[field.name] = _widen_column(F.col(field.name), source, field.dataType)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.withColumns(casts) if casts else df


def _widen_column(column, source: T.DataType, target: T.DataType):
    """Widen one column; structs and arrays of structs are rebuilt by name."""
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        src = {f.name: f.dataType for f in source.fields}
        return F.struct(
            *[
                _widen_column(column.getField(f.name), src[f.name], f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        if isinstance(target.elementType, T.StructType):
            return F.transform(
                column,
                lambda x: _widen_column(x, source.elementType, target.elementType),
            )
        return column.cast(target)
    return column.cast(target)
