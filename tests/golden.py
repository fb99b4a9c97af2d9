"""Twelve made-up export lines whose answers tell the three stars apart.

The rows are invented for the tests.  They cover 12 AM and PM, an exact
duplicate line (A05), a null token (A06), a missing birth date and sex
(A07), quoting, one month in two years, a tie at fifth place, and the age
edges: exactly 10 years (A01), a day more (A02), 11 months 29 days (A03)
and 11 months 30 days (A04) at the reporting date 2023-12-31.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from outcome_mart import schemas

AS_OF = "2023-12-31"

ROWS = [
    ("A01", "Miso", "01/05/2023 12:30:00 AM", "Jan 2023", "12/31/2013", "Adoption", "Foster", "Cat", "Spayed Female", "9 years", "Siamese", "Cream"),
    ("A02", "", "01/05/2023 12:30:00 PM", "Jan 2023", "12/30/2013", "Adoption", "", "Cat", "Neutered Male", "9 years", "Tabby", "Grey"),
    ("A01", "Miso", "03/10/2023 09:00:00 AM", "Mar 2023", "12/31/2013", "Transfer", "Partner", "Cat", "Spayed Female", "9 years", "Siamese", "Cream"),
    ("A03", "Pip", "06/01/2023 04:15:00 PM", "Jun 2023", "01/02/2023", "Adoption", "Foster", "Cat", "Intact Male", "4 months", "Tabby", "Black"),
    ("A04", "Fern", "06/01/2023 05:00:00 PM", "Jun 2023", "01/01/2023", "Adoption", "Foster", "Cat", "Unknown", "5 months", "Manx", "White"),
    ("A05", "Rook", "01/20/2022 10:00:00 AM", "Jan 2022", "05/05/2020", "Adoption", "Foster", "Dog", "Neutered Male", "1 year", "Collie, Rough", "Brown"),
    ("A05", "Rook", "01/20/2022 10:00:00 AM", "Jan 2022", "05/05/2020", "Adoption", "Foster", "Dog", "Neutered Male", "1 year", "Collie, Rough", "Brown"),
    ("A06", "Sky", "07/04/2023 08:00:00 AM", "Jul 2023", "02/02/2022", "N/A", "", "Bird", "Unknown", "1 year", "Finch", "Yellow"),
    ("A07", "Moss", "08/15/2023 01:00:00 PM", "Aug 2023", "", "Adoption", "", "Cat", "", "", "Tabby", "Orange"),
    ("A08", 'Big "Bo"', "09/09/2023 11:59:59 PM", "Sep 2023", "02/29/2020", "Transfer", "Partner", "Dog", "Intact Female", "3 years", "Boxer", "Tan"),
    ("A08", 'Big "Bo"', "10/10/2023 07:00:00 AM", "Oct 2023", "02/29/2020", "Transfer", "Partner", "Dog", "Intact Female", "3 years", "Boxer", "Tan"),
    ("A09", "", "03/10/2023 03:00:00 PM", "Mar 2023", "03/01/2022", "Died", "", "Other", "Unknown", "1 year", "Bat", "Brown"),
]


def write_export(rows=ROWS, folder: str | None = None) -> str:
    """Write ``rows`` as ``outcome_export.parquet`` in a fresh folder; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="golden-")
    columns = {"src_line": pa.array(range(len(rows)), pa.int64())}
    for i, name in enumerate(schemas.EXPORT_TEXT_COLUMNS):
        columns[name] = pa.array([r[i] for r in rows], pa.string())
    pq.write_table(pa.table(columns), os.path.join(folder, "outcome_export.parquet"))
    return folder
