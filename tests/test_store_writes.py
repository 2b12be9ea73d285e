"""Tests that a sample's files are written concurrently only on high-latency storage."""

import pytest
from pyspark.sql import functions as F

from platework.jvm import compile_java
from platework.sources import folders

# Fake file system that records which thread wrote each file and adds latency in the "slow" directory.
SIGNING_STORE_JAVA_SOURCE = """
    package signing;

    import java.io.*;
    import org.apache.hadoop.fs.*;

    public class SigningStore extends RawLocalFileSystem {
        public static final StringBuffer WRITES = new StringBuffer();

        public java.net.URI getUri() {
            return java.net.URI.create("signing:///");
        }

        public FSDataOutputStream create(Path file, boolean overwrite) throws IOException {
            try {
                if (file.getParent().getName().equals("slow")) {
                    Thread.sleep(5);
                }
            } catch (InterruptedException stopped) {
                throw new InterruptedIOException();
            }
            WRITES.append(file.toUri().getPath() + " by " + Thread.currentThread().getName() + "\\n");
            return new FSDataOutputStream(OutputStream.nullOutputStream(), null);
        }
    }
"""


@pytest.fixture(scope="module")
def writes(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    loader = compile_java(
        spark, SIGNING_STORE_JAVA_SOURCE, hadoop_conf.getClassLoader()
    )
    hadoop_conf.setClassLoader(loader)
    hadoop_conf.set("fs.signing.impl", "signing.SigningStore")
    return loader.loadClass("signing.SigningStore").getField("WRITES").get(None)


@pytest.mark.parametrize(
    ("folder", "thread"), [("quick", "Executor task"), ("slow", "ForkJoinPool")]
)
def test_files_are_written_concurrently_only_on_slow_storage(
    spark, writes, tmp_path, folder, thread
):
    keys_col = F.array(
        *(F.format_string(f"{folder}/%d_{index}.jpg", "id") for index in range(10))
    )
    error_col = folders.write_file_group(
        f"signing:{tmp_path}", keys_col, F.array_repeat(F.lit(b"x"), 10)
    )
    assert (
        spark.range(50, numPartitions=1).select(error_col).collect() == [(None,)] * 50
    )

    lines = writes.toString().splitlines()
    write_log = [
        line.split(".jpg by ")
        for line in lines
        if line.startswith(str(tmp_path)) and ".jpg" in line
    ]
    stems = [path.rpartition("/")[2] for path, _ in write_log]
    assert sorted(stems) == sorted(
        f"{sample_id}_{index}" for sample_id in range(50) for index in range(10)
    )
    assert stems[9::10] == [f"{sample_id}_9" for sample_id in range(50)]
    assert sum(thread_name.startswith(thread) for _, thread_name in write_log) > 350
