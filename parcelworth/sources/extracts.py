"""Read a directory of assessor extracts, stored as Parquet tables or as raw publisher downloads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from parcelworth.operators.columns import (
    deduplicate_names,
    plain_name,
    require_columns,
    select_columns,
)
from parcelworth.sources.csv_tables import cast_columns, read_csv
from parcelworth.sources.files import FileSource
from parcelworth.sources.schemas import EXTRACT_COLUMNS
from parcelworth.sources.storage import exists

FILE_TABLE = "sale_files"
DELIVERIES = ("nyc", "nys")


@dataclass(frozen=True)
class Extracts:
    """Resolves extract NAME to `folder/NAME.parquet`, then `folder/NAME.csv` (file or directory).

    `paths` overrides the location of an extract, e.g. a download with the publisher's file name.
    Raw source files are read from the directory that `paths` gives for `nyc` or `nys`, falling
    back to the `sale_files` table and then to subdirectories with those names. `csv_options` are
    passed to `read_csv`.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    csv_options: Mapping[str, str | bool] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(self.paths.keys() - {*EXTRACT_COLUMNS, *DELIVERIES}):
            raise ValueError(f"Unknown extracts: {', '.join(unknown)}")

    @classmethod
    def of(cls, spark: SparkSession, data_dir: "Input") -> "Extracts":
        return data_dir if isinstance(data_dir, Extracts) else cls(spark, data_dir)

    def raw(self, name: str) -> DataFrame:
        """Read all columns of an extract as stored, with names normalized to snake_case."""
        path = self._locate(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {name}.csv."
            )
        if path.endswith(".parquet"):
            df = self.spark.read.parquet(path)
        else:
            df = read_csv(self.spark, path, **self.csv_options)
        names = deduplicate_names(map(plain_name, df.columns))
        return df if names == df.columns else df.toDF(*names)

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read and cast an extract's declared columns, or a subset. Raise if any are missing."""
        declared_types = EXTRACT_COLUMNS[name]
        df = select_columns(
            self.raw(name), columns or list(declared_types), source=name
        )
        casts = {
            column: declared_types[column]
            for column, type_ in df.dtypes
            if type_ != declared_types[column]
        }
        return cast_columns(df, casts) if casts else df

    def loose_folder(self, source: FileSource) -> str | None:
        """Return the directory containing a source's files, or None if they are in a table."""
        if source.folder in self.paths:
            return self._locate(source.folder)
        return None if self._locate(FILE_TABLE) else f"{self.folder}/{source.folder}"

    def files(self, source: FileSource) -> DataFrame:
        """Return the `file_path` and `file_bytes` of each file in a source."""
        if not (folder := self.loose_folder(source)):
            return source.among(self.table(FILE_TABLE))
        non_empty_files = source.load(self.spark.read, folder)
        return non_empty_files.unionByName(source.empty_files(self.spark, folder))

    def table_stream(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream a Parquet extract as its files arrive, using the declared schema."""
        path = self._locate(name)
        if path is None or not path.endswith(".parquet"):
            raise FileNotFoundError(
                f"A stream of {name} needs {self.folder}/{name}.parquet."
            )
        declared_types = EXTRACT_COLUMNS[name]
        schema = ", ".join(
            f"{column} {declared_types[column]}" for column in columns or declared_types
        )
        # Missing columns would silently be read as null, so validate unless there is no data yet.
        if not self.spark.read.schema(schema).parquet(path).isEmpty():
            require_columns(self.raw(name), columns or declared_types, name)
        # A streaming path must be a directory or a glob. Using a glob also supports a single file.
        parent, _, basename = path.rpartition("/")
        return (
            self._stream_reader(files_per_batch)
            .schema(schema)
            .parquet(f"{parent}/{{{basename}}}")
        )

    def file_stream(
        self, source: FileSource, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a source's files as they arrive. Zero-byte files in a directory are skipped."""
        if not (folder := self.loose_folder(source)):
            return source.among(
                self.table_stream(FILE_TABLE, files_per_batch=files_per_batch)
            )
        return source.load(self._stream_reader(files_per_batch), folder)

    def _stream_reader(self, files_per_batch: int | None):
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _locate(self, name: str) -> str | None:
        if name in self.paths:
            return self.paths[name].rstrip("/")
        candidates = (
            f"{self.folder}/{name}.{extension}" for extension in ("parquet", "csv")
        )
        return next((path for path in candidates if exists(self.spark, path)), None)


# Job input: a directory of extracts with their default names, or an `Extracts` with explicit paths.
Input = str | Extracts
