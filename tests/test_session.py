from tillstream.session import new_run_dir, shared_dir


def test_shared_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.sparkContext._jsc.sc().getCheckpointDir().get()
    assert shared_dir(spark) == configured.rstrip("/")


def test_each_run_gets_a_new_folder_below_it(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job/run-")
