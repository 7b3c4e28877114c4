"""postings: a PySpark engine for job-posting data.

Search-result cards, job detail pages, the jobs file and the listing/application store are read as
DataFrames; the modules below turn them into parsed postings, resolved apply links, platform groups,
outbound payloads, store updates and reports, all as lazy DataFrame plans that Catalyst optimises.

Layout:
    functions  column expressions (card text, URLs, HTML) used inside whole-stage codegen
    operators  DataFrame -> DataFrame transformations over whole tables
    sources    typed readers and writers (tables, jobs file, tracker CSV, run log, versioned tables)
    plans      end-to-end jobs taking (spark, data_dir) that read the tables and run the operators
    streaming  incremental versions of the discovery, resolution, metrics and streak jobs
    sql        views, SQL-callable functions and ad hoc SQL

Run a single job from the command line with ``python -m postings <module>.<job> <data_dir> <out>``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "sql"]
