"""SparkSession setup. Jobs run in any session; these settings only improve performance."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JVM does not JIT-compile larger methods, which wide feature projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "arrears") -> SparkSession:
    """Return the active session, or create one with the recommended settings as defaults."""
    if active := SparkSession.getActiveSession():
        return active
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    context = spark.sparkContext
    settings = dict(RECOMMENDED_SETTINGS)
    if context.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    for setting, value in settings.items():
        if not context.getConf().contains(setting):
            spark.conf.set(setting, value)
    return spark
