"""The package archive must reach the workers whatever storage the session shares."""

from pyspark.sql import SparkSession

from adlens import session


class _Context:
    applicationId = "app-without-local-storage"

    def __init__(self):
        self.shipped = []

    def addPyFile(self, path):
        self.shipped.append(path)


class _Session:
    """A session whose shared folder is an HDFS path that this machine cannot open."""

    def __init__(self):
        self.sparkContext = _Context()
        self.conf = {"spark.checkpoint.dir": "hdfs://namenode/checkpoints"}


def test_archive_needs_no_shared_path():
    import zipfile

    fake = _Session()
    session.ship_package(fake)
    session.ship_package(fake)
    (archive,) = fake.sparkContext.shipped
    assert "adlens/session.py" in zipfile.ZipFile(archive).namelist()


def test_shared_dir_follows_the_session(spark: SparkSession):
    assert session.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
