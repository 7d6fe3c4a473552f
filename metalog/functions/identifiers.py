"""Identifier expressions over the flat object table.

An object row carries ``kind`` and the raw parts of its path: target project,
location and entry group, host, database, schema and table names. Every
identifier is a pure function of those columns, so names, qualified names,
parents and type paths are one projection with no self-join.

Formats (p, l, g: target; h: host; d: database; s: schema; t: table or view)::

    instance  projects/{p}/locations/{l}/entryGroups/{g}/entries/{h, ':' -> '@'}
    database  {instance}/databases/{d}
    schema    {database}/database_schemas/{s, '#' -> '!'}
    table     {schema}/tables/{t}
    view      {schema}/views/{t}

    FQN       postgresql:`{h}` [.{d} [.{s, in backticks when it holds '#'} [.{t}]]]
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metalog import model


def _c(name: str) -> Column:
    return F.col(name)


def host_in_name(host: Column) -> Column:
    """Hosts may carry ':port'; a resource name spells ':' as '@'."""
    return F.translate(host, ":", "@")


def schema_in_name(schema: Column) -> Column:
    """'#' is not allowed in resource names; it is spelled '!'."""
    return F.translate(schema, "#", "!")


def schema_in_fqn(schema: Column) -> Column:
    """A schema holding '#' is wrapped in backticks inside a qualified name."""
    return F.when(schema.contains("#"), F.concat(F.lit("`"), schema, F.lit("`"))).otherwise(schema)


def host_in_fqn(host: Column) -> Column:
    return F.concat(F.lit("`"), host, F.lit("`"))


def instance_name(project: Column, location: Column, group: Column, host: Column) -> Column:
    return F.concat(
        F.lit("projects/"), project,
        F.lit("/locations/"), location,
        F.lit("/entryGroups/"), group,
        F.lit("/entries/"), host_in_name(host),
    )


def _names() -> dict[str, Column]:
    inst = instance_name(
        _c("target_project"), _c("target_location"), _c("entry_group"), _c("host")
    )
    db = F.concat(inst, F.lit("/databases/"), _c("database"))
    schema = F.concat(db, F.lit("/database_schemas/"), schema_in_name(_c("schema_name")))
    table = F.concat(schema, F.lit("/tables/"), _c("table_name"))
    view = F.concat(schema, F.lit("/views/"), _c("table_name"))
    return {"instance": inst, "database": db, "schema": schema, "table": table, "view": view}


def _by_kind(parts: dict[str, Column], default: Column | None = None) -> Column:
    kind = _c("kind")
    expr = None
    for k, value in parts.items():
        expr = F.when(kind == k, value) if expr is None else expr.when(kind == k, value)
    return expr.otherwise(default) if default is not None else expr


def resource_name() -> Column:
    """The object's path-like resource name, its identity in the catalog."""
    return _by_kind(_names())


def qualified_name() -> Column:
    """The dotted fully qualified name, host always in backticks."""
    inst = F.concat(F.lit(model.SYSTEM + ":"), host_in_fqn(_c("host")))
    db = F.concat(inst, F.lit("."), _c("database"))
    schema = F.concat(db, F.lit("."), schema_in_fqn(_c("schema_name")))
    rel = F.concat(schema, F.lit("."), _c("table_name"))
    return _by_kind({"instance": inst, "database": db, "schema": schema, "table": rel, "view": rel})


def parent_entry(profile: model.Profile | str = model.COMPAT) -> Column:
    """The parent's resource name; '' (not NULL) for no parent.

    compat: schemas hang from the instance and views have no parent.
    corrected: schemas hang from their database and views from their schema.
    """
    profile = model.as_profile(profile)
    n = _names()
    empty = F.lit("")
    schema_parent = n["instance"] if profile.schema_parent == "instance" else n["database"]
    view_parent = empty if profile.view_parent == "none" else n["schema"]
    return _by_kind(
        {
            "instance": empty,
            "database": n["instance"],
            "schema": schema_parent,
            "table": n["schema"],
            "view": view_parent,
        }
    )


def entry_type_path() -> Column:
    return F.concat(
        F.lit("projects/"), _c("target_project"),
        F.lit("/locations/"), _c("target_location"),
        F.lit("/entryTypes/" + model.SYSTEM + "-"), _c("kind"),
    )


def marker_key() -> Column:
    """Key (and aspect type) of the kind's empty marker aspect: p.l.postgresql-{kind}."""
    return F.concat(
        _c("target_project"), F.lit("."), _c("target_location"),
        F.lit("." + model.SYSTEM + "-"), _c("kind"),
    )


def is_relation() -> Column:
    return _c("kind").isin("table", "view")


def aspect_keys(schema_key: str = model.SCHEMA_ASPECT_KEY) -> Column:
    """[schema key, marker key] for tables and views, [marker key] otherwise."""
    return F.when(is_relation(), F.array(F.lit(schema_key), marker_key())).otherwise(
        F.array(marker_key())
    )


def is_foreign_aspect(aspect_key: Column) -> Column:
    """Whether no export produces an aspect of this key: it is neither the schema aspect nor a kind's marker."""
    parts = F.split(aspect_key, r"\.", 3)
    marker = (F.size(parts) == 3) & parts.getItem(2).isin(*[f"{model.SYSTEM}-{k}" for k in model.KINDS])
    return ~marker & (aspect_key != model.SCHEMA_ASPECT_KEY)


def aspect_type_path(aspect_key: Column) -> Column:
    """Map an aspect key 'p.l.id' (split at the first two dots) to its type path."""
    parts = F.split(aspect_key, r"\.", 3)
    return F.when(
        F.size(parts) == 3,
        F.concat(
            F.lit("projects/"), parts.getItem(0),
            F.lit("/locations/"), parts.getItem(1),
            F.lit("/aspectTypes/"), parts.getItem(2),
        ),
    )
