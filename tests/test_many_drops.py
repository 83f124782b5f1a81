"""Test that small files do not each require a separate task or directory lookup."""

from unittest.mock import Mock

from pyarrow import fs

from forecourt.sources import files
from forecourt.sources.inbox import read_csv_files
from tests.support import (
    drop,
    list_file_names,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    settings,
)


def test_small_files_are_packed_into_partitions_by_size(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    csv_files = {
        f"{n}.csv": drop(make_csv_record(str(n))) for n in range(100 * parallelism)
    }
    write_raw_files(tmp_path, csv_files)
    with settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        df = read_csv_files(spark, tmp_path)
        assert df.rdd.getNumPartitions() == parallelism
        assert collect_as_dict(df, "file_name", "content") == csv_files


def test_writer_creates_each_directory_once_and_writes_atomically(tmp_path):
    filesystem = Mock(wraps=fs.LocalFileSystem())
    names = [f"{n}.csv" for n in range(10)]
    open_atomic = files._atomic_file_writer(filesystem, str(tmp_path))
    for name in names:
        with open_atomic(f"{tmp_path}/run/{name}") as stream:
            stream.write(name.encode())
            assert not (tmp_path / "run" / name).exists()
        assert (tmp_path / "run" / name).read_text() == name
    assert filesystem.create_dir.call_count == 2 and list_file_names(tmp_path) == names
