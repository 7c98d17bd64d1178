"""Plan checks: no Python evaluation in the jobs' plans, and scans read only the columns a job needs."""

import pytest

from shopseg.operators.messages import decode_messages, distinct_messages, with_arrival
from shopseg.plans import log_jobs as L
from shopseg.plans import model_jobs as MJ
from shopseg.plans import topic_jobs as T
from tests.conftest import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [L.label_listings, L.prepare_training_features, MJ.score_with_saved_model,
                                 T.decode_listing_messages, L.category_segment_mix],
                         ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_is_pruned(spark):
    text = plan_text(L.label_listings(spark, tables("sf0.001")))
    assert "about_product" not in text and "review_content" not in text
    assert "discounted_price" in text


def test_arrival_decodes_each_value_once(spark):
    messages = T.read_table(spark, tables("sf0.001"), T.TOPIC_MESSAGES)
    times = messages.withColumnRenamed("timestamp", "broker_ts")
    arrived = with_arrival(distinct_messages(decode_messages(messages).drop("value")), times=times)
    assert arrived._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
