"""CSV scans find every row, however the root is written."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beatwise.sources.csv_files import relative_path, scan_outcome_csv, scan_street_csv


@pytest.fixture()
def root(scratch_dir):
    folder = Path(scratch_dir, "feeds +1", "2021-05")
    folder.mkdir(parents=True)
    # Invented rows in the layout of the monthly files.
    (folder / "2021-05-north-elmwold-street.csv").write_text("h,h,h,h,h,h,h,h,h,h,h,h\nA,2021-05,F,F,1,2,L,X,N,Theft,Open,\n")
    (folder / "2021-05-north-elmwold-outcomes.csv").write_text("h,h,h,h,h,h,h,h,h,h\nA,2021-05,F,F,1,2,L,X,N,Charged\n")
    return str(folder.parent)


def test_scans_name_files_below_any_form_of_the_root(spark, root):
    relative = os.path.relpath(root)
    for form in (root, f"{root}/", f"file:{root}", f"file://{root}", relative, f"{os.path.dirname(root)}/./{os.path.basename(root)}"):
        (street,) = scan_street_csv(spark, form).collect()
        (outcome,) = scan_outcome_csv(spark, form).collect()
        assert street.source_file == "2021-05/2021-05-north-elmwold-street.csv"
        assert (outcome.source_file, outcome.outcome_type) == ("2021-05/2021-05-north-elmwold-outcomes.csv", "Charged")


def test_a_file_outside_the_root_is_an_error(spark, root, scratch_dir):
    files = spark.read.text(f"{root}/2021-05").select(relative_path(spark, f"{scratch_dir}/other").alias("name"))
    with pytest.raises(Exception, match="not below"):
        files.agg(F.count("name")).collect()
