"""Tables that jobs write: counts added once, reject tables, kept start positions, and the command line."""

import tempfile
from changeloom.plans import  messages
from tests.conftest import rows_of


def test_rejects_and_accepted_rows_make_up_the_log(spark, odd):
    log = spark.read.parquet(f"{odd}/binlog_messages.parquet")
    rejects = messages.quarantine_bad_messages(spark, odd)
    assert rejects.count() > 0 and rejects.where("reason IS NULL OR reason = ''").count() == 0
    assert rejects.count() + messages.parse_changelog(spark, odd).count() == log.count()
