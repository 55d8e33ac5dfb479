"""Jobs that store tables: what they wrote is read back from the shared
folder; streams read tables stored as folders."""

import glob
import os

from helpers import data_dir

from pyspark.sql import functions as F

from seam.plans import (camera
                        )
from seam.session import shared_dir
from seam.sources.tables import read_table, stream_table


def _stored(spark, job, part=""):
    folders = glob.glob(f"{shared_dir(spark)}/{job}/*{part}")
    assert folders
    return max(folders, key=os.path.getmtime)


def test_stream_reads_a_folder_of_files(spark, work_dir):
    frames = read_table(spark, data_dir("odd"), "camera_frames")
    frames.repartition(3).write.parquet(f"{work_dir}/many/camera_frames.parquet")
    (stream_table(spark, f"{work_dir}/many", "camera_frames").writeStream
     .format("parquet").option("path", f"{work_dir}/many-out")
     .option("checkpointLocation", f"{work_dir}/many-state")
     .trigger(availableNow=True).start().awaitTermination())
    assert spark.read.parquet(f"{work_dir}/many-out").count() == frames.count()


def test_tracks_may_share_a_vote_number(spark):
    # Made-up votes: two tracks observed under the same number.
    votes = spark.range(2).select(
        (F.col("id") + 5).alias("track_id"), F.lit("a").alias("camera"),
        F.lit("2024-03-01").cast("timestamp").alias("ts"),
        F.lit(1).cast("long").alias("seq"), F.lit(20).alias("age"),
        F.lit("male").alias("gender"))
    assert camera.vote_estimates(votes).count() == 2
