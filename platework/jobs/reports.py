"""Reporting jobs: sorted sales totals, status line routing and flower measurement summaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platework.operators import flowers
from platework.operators.ordering import with_row_ids
from platework.operators.runs import parse_lines
from platework.operators.sales import totals_by_product
from platework.operators.tables import describe_columns
from platework.schemas import FLOWER_CSV_SCHEMA, MEASUREMENT_COLUMNS
from platework.sources.sheets import read_csv_files
from platework.sources.tables import save_table


def save_product_totals(sales_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with each product's ``total_sold``, and return it.

    Rows are sorted by product within and across files. ``position`` is the 1-based row number.
    """
    totals_df = with_row_ids(
        totals_by_product(sales_df).drop("n_rows"), ["product"], "position", start=1
    )
    return save_table(
        totals_df.select("position", "product", "total_sold").orderBy("position"),
        location,
    )


def route_status_lines(log_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with the parsed lines, partitioned by route, and return it."""
    return save_table(parse_lines(log_df), location, partition_by=["route"])


@dataclass(frozen=True)
class FlowerReport:
    """Report on a folder of flower measurement CSV files. Each DataFrame is evaluated lazily."""

    column_types: list[tuple[str, str]]
    statistics: DataFrame
    longest_sepals: DataFrame
    by_species: DataFrame

    def show(self) -> None:
        """Print the whole report."""
        print(
            "\n".join(f"{name}: {data_type}" for name, data_type in self.column_types)
        )
        for df in (self.statistics, self.longest_sepals, self.by_species):
            df.show(truncate=False)


def build_flower_report(spark: SparkSession, root: str) -> FlowerReport:
    """Summarise the flower measurements in the CSV files under ``root``."""
    flowers_df = read_csv_files(spark, root, FLOWER_CSV_SCHEMA).drop("path")
    return FlowerReport(
        column_types=flowers_df.dtypes,
        statistics=describe_columns(flowers_df, MEASUREMENT_COLUMNS),
        longest_sepals=flowers.longest_sepals(flowers_df, tie_break=flowers_df.columns),
        by_species=flowers.with_common_names(flowers.summarise_species(flowers_df)),
    )
