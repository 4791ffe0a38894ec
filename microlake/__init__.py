"""microlake: Spark jobs that turn coded survey and exam microdata into analysis-ready tables.

The package is a set of plain functions from DataFrame to DataFrame (operators), readers and
writers for the formats the microdata arrives in (sources), column expressions (functions),
end-to-end jobs over named tables (plans), a keyword-capture stream (streaming) and a
command-line entry point that runs one job by name (cli).
"""

__version__ = "0.1.0"
