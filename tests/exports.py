"""Synthetic exports with dirty data, small enough to compute the expected tables by hand."""

import os
from pathlib import Path

PROGRAMS = """projectID;legalBasis;title
2;P-B;Second
2;P-A;First
1;P-B;Second renamed
1;;No code
2;P-B;Second
"""

EXPORTS = {
    "project.csv": """id;;title;status;startDate;endDate;totalCost;keywords;junk
2;x;"Solar; wind";SIGNED;2021-01-03;2021-01-13;100.5;k;j
1;x;Ocean;CLOSED;2020-02-28;2020-03-01;1,5;k;j
2;x;Later copy;CLOSED;2019-01-01;2019-01-02;7;k;j
3;x;No dates;;bad;;abc;k;j
4;x;Too long;SIGNED;2022-01-01;2022-01-02;1;k;j;extra
5;x;Short;SIGNED;2021-01-03
""",
    "organization.csv": """projectId;organisationID;name;country;role;ecContribution
2;20;Beta; DE ;lead;10
2;20;Beta;DE;partner;10
2;10;Alpha;NA;partner;5
1;30;Gamma;FR;lead;7
5;30;Gamma SA;FR;lead;8
9;40;Delta;;lead;x
""",
    "legalBasis.csv": PROGRAMS,
    "topics.csv": PROGRAMS.replace("projectID;legalBasis", "id;topic").replace(
        ";", ","
    ),
}


def write_exports(
    root: Path, exports: dict[str, str] = EXPORTS, mtime: int = 1_700_000_000
) -> None:
    """Write exports with the given ``mtime`` to the bronze folder of the lake at ``root``."""
    (root / "bronze").mkdir(parents=True, exist_ok=True)
    for name, content in exports.items():
        (root / "bronze" / name).write_text(content)
        os.utime(root / "bronze" / name, (mtime, mtime))
