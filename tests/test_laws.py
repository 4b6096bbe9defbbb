"""Laws that tie the jobs to one another, on the smallest real tables."""

from pyspark.sql import functions as F

from wavemark import settings
from wavemark.jobs import capture, extracts
from wavemark.plans import entities as E
from wavemark.settings import FLOOR
from wavemark.sources.files import Sources


def test_unmatched_and_loaded_links_partition_current_links(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    current = capture.current_links(spark, folder).select("id")
    lost = extracts.unmatched_links(spark, folder).select(F.col("id_link").alias("id"))
    loaded = extracts.link_extract(spark, folder).select(F.col("id_link").alias("id")).distinct()
    assert lost.join(loaded, "id").count() == 0
    both = lost.unionByName(loaded)
    assert both.count() == current.count()
    assert both.exceptAll(current).count() == 0


def test_fanout_load_rows_sum_to_the_version_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    src = Sources(spark, folder)
    batch_ids = E.keep_tactics(E.changed(src["src_version"], FLOOR), settings.EXCLUDED_TACTICS) \
        .select(F.col("id").alias("id_version"))
    fanout = extracts.version_segment_fanout(spark, folder).join(batch_ids, "id_version", "left_semi")
    total = fanout.agg(F.sum("load_rows")).first()[0]
    assert total == extracts.version_extract(spark, folder).count()
