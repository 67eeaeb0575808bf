"""Hand-worked answers on a tiny made-up feed."""

import datetime as dt

import pytest

from feedloom.plans import messages as M




def test_reply_latency_does_not_depend_on_bucket_size(spark, sf001):
    small = {tuple(r) for r in M.reply_latency(spark, sf001, bucket_seconds=60).collect()}
    whole = {tuple(r) for r in M.reply_latency(spark, sf001, bucket_seconds=10**9).collect()}
    assert small == whole and small
