"""Column expressions for field modes, metadata classes and the system-schema filter.

All are built-in Spark expressions, so they stay inside whole-stage code
generation instead of crossing into a Python worker per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metalog import model


def field_mode(is_nullable: Column) -> Column:
    """Exactly 'YES' is NULLABLE; anything else, NULL included, is REQUIRED."""
    return F.when(is_nullable == F.lit("YES"), F.lit("NULLABLE")).otherwise(F.lit("REQUIRED"))


def metadata_type(data_type: Column, profile: model.Profile | str = model.COMPAT) -> Column:
    """Classify a type name into NUMBER, STRING, DATETIME, BOOLEAN or OTHER.

    The whole upper-cased string is matched, without trimming; NULL is OTHER.
    """
    return metadata_type_of_upper(F.upper(data_type), profile)


def metadata_type_of_upper(upper: Column, profile: model.Profile | str = model.COMPAT) -> Column:
    """The same for a name in upper case. Lambdas evaluate an expression at each mention, so they convert a name first."""
    profile = model.as_profile(profile)
    strings = model.STRING_TYPES
    datetimes = model.DATETIME_TYPES
    if profile.long_type_names:
        strings = strings + model.LONG_STRING_TYPES
        datetimes = datetimes + model.LONG_DATETIME_TYPES
    return (
        F.when(upper.isin(*model.NUMBER_TYPES), F.lit("NUMBER"))
        .when(upper.isin(*strings), F.lit("STRING"))
        .when(upper.isin(*datetimes), F.lit("DATETIME"))
        .when(upper.isin(*model.BOOLEAN_TYPES), F.lit("BOOLEAN"))
        .otherwise(F.lit("OTHER"))
    )


def is_user_schema(schema_name: Column, profile: model.Profile | str = model.COMPAT) -> Column:
    """True for schemas the export keeps; case-sensitive, no trimming.

    compat drops names LIKE 'pg_%', where '_' matches any one character (so
    'pgagent' is dropped); corrected drops only names starting with 'pg_'.
    Both drop 'information_schema'. A NULL name is never a user schema.
    """
    profile = model.as_profile(profile)
    if profile.schema_filter == "like":
        system = schema_name.like("pg_%")
    else:
        system = schema_name.startswith("pg_")
    return F.coalesce(~system & (schema_name != F.lit("information_schema")), F.lit(False))
