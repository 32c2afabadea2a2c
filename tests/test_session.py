"""Session settings and where job files go."""

import os

from tableferry.session import RESULT_SETTINGS, configure_session, new_work_dir, shared_root


def test_settings_that_decide_results(spark):
    configure_session(spark)
    for key, value in RESULT_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = new_work_dir(spark, "t-session"), new_work_dir(spark, "t-session")
    assert a != b and a.startswith(root) and b.startswith(root)
    if "://" not in a:
        assert os.path.isdir(a)
