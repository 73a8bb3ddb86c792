from retailflow.session import tune_session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_local_mode_uses_one_shuffle_partition_per_core_unless_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    default_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    configured_session.conf.set(SHUFFLE_PARTITIONS_KEY, "200")
    for session in (default_session, configured_session):
        tune_session(session)
    assert default_session.conf.get(SHUFFLE_PARTITIONS_KEY) == str(
        spark.sparkContext.defaultParallelism
    )
    assert configured_session.conf.get(SHUFFLE_PARTITIONS_KEY) == "200"
