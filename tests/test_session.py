"""Where jobs write: the session's shared folder."""

from wayfarer.session import output_path, shared_root


def test_outputs_live_under_the_checkpoint_setting(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert output_path(spark, "panel").startswith(root + "/wayfarer/")
