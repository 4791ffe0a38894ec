"""Settings shared by the jobs: warehouse connection and output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

from microlake.workspace import is_local_master, join, local_path, shared_dir

# Session settings a deployment sets to publish to its own warehouse database.
WAREHOUSE_URL_KEY = "spark.microlake.warehouse.url"
WAREHOUSE_DRIVER_KEY = "spark.microlake.warehouse.driver"
WAREHOUSE_USER_KEY = "spark.microlake.warehouse.user"
WAREHOUSE_PASSWORD_KEY = "spark.microlake.warehouse.password"

_DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def warehouse_connection(spark: SparkSession) -> dict[str, str]:
    """JDBC settings from the session; in local mode without settings, an embedded Derby
    database (in-process, no server) inside the session's shared folder."""
    url = spark.conf.get(WAREHOUSE_URL_KEY, None)
    if url:
        connection = {"url": url}
        for key, option in ((WAREHOUSE_DRIVER_KEY, "driver"), (WAREHOUSE_USER_KEY, "user"),
                            (WAREHOUSE_PASSWORD_KEY, "password")):
            value = spark.conf.get(key, None)
            if value:
                connection[option] = value
        return connection
    if not is_local_master(spark):
        raise RuntimeError(f"set {WAREHOUSE_URL_KEY} to the warehouse JDBC URL")
    app = spark.sparkContext.applicationId
    path = local_path(join(shared_dir(spark), "microlake", f"warehouse-{app}"))
    return {"url": f"jdbc:derby:{path};create=true", "driver": _DERBY_DRIVER}
