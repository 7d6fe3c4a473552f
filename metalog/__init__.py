"""metalog: relational metadata to data-catalog import items, on Spark.

Layers, bottom up:

* ``sources``   read the landed ``information_schema`` extracts (declared schemas), the stored
                catalog (VARIANT parse with quarantine) and live databases over JDBC.
* ``functions`` column expressions: field modes, metadata classes, the system-schema filter,
                resource and qualified names, parents, type paths, aspects and items.
* ``operators`` DataFrame-to-DataFrame steps: relations and ordered fields, the flat object
                table, file order, scope check and sync, curated landing tables, guarded joins.
* ``sinks``     JSON Lines output and write-once published runs.
* ``plans``     the jobs a data team runs: export, sync and reports, each ``(spark, base_dir)``.
* ``streaming`` the export, validation and sync labels kept current as extracts land.
"""
