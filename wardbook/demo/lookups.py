"""Lookup codes for the synthetic hospital. Titles are numbered placeholders, such as "Fund 3"."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.codes import CodeGroup

CODE_GROUP_SIZES = {
    CodeGroup.SECTION: 23,
    CodeGroup.COUNTRY: 13,
    CodeGroup.SOURCE: 6,
    CodeGroup.PAYER: 8,
    CodeGroup.FUND: 4,
    CodeGroup.WARD_CLASS: 4,
}
# Slices of the section codes assigned to doctors, beds and cashiers, respectively.
CLINICS = slice(4, 18)
WARDS = slice(18, 22)
OFFICES = slice(22, 23)


def get_code_ids(group: str, subset: slice = slice(None)) -> list[int]:
    """Return the ids in a code group, optionally sliced. Each group has a reserved range of 100 ids."""
    first_id = 100 * (list(CODE_GROUP_SIZES).index(group) + 1) + 1
    return list(range(first_id, first_id + CODE_GROUP_SIZES[group]))[subset]


def codes(spark: SparkSession) -> DataFrame:
    """Build the lookup table containing the codes of all groups."""
    rows = [
        {
            "id": code_id,
            "group_code": group,
            "code": f"{group[0]}{code_id}",
            "title": f"{group.capitalize()} {number}",
        }
        for group in CODE_GROUP_SIZES
        for number, code_id in enumerate(get_code_ids(group), 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
