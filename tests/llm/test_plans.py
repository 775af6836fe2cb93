import re

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import physical_plan
from wattmart.llm import quality, secret_scan, sharding


def test_quality_and_secret_scan_plans_have_no_python_udfs_or_shuffles(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    weights = (0,)
    for result_df in (
        quality.score_documents(docs, quality.QualityModel(weights)),
        quality.filter_by_quality(docs, quality.QualityModel(weights)),
        secret_scan.scan(docs, secret_scan.RandomnessModel(weights)),
        secret_scan.redact(docs, secret_scan.RandomnessModel(weights)),
    ):
        assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_shard_assignment_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow",
        physical_plan(
            sharding.assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), 1000)
        ),
    )
