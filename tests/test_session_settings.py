"""Answers do not depend on session settings: ANSI mode, adaptive execution,
shuffle width or the session time zone."""

from __future__ import annotations

import pytest

from tessera.plans import clicks, text

UNFRIENDLY = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture()
def unfriendly_session(spark):
    saved = {k: spark.conf.get(k, None) for k in UNFRIENDLY}
    for k, v in UNFRIENDLY.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_overflow_still_fails_without_ansi(unfriendly_session):
    from tessera.operators.validation import valid_sum_and_rejects

    big = str(2**63 - 1)
    df = unfriendly_session.createDataFrame([(big,), (big,)], "value string")
    with pytest.raises(Exception, match="(?i)overflow"):
        valid_sum_and_rejects(df).collect()
