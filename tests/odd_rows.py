"""Edge-case rows to append to the sample tables. All are synthetic, including the malformed text."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.sources.schemas import INPUT_TABLES
from tests.support import (
    make_arrow_table,
    make_assessment,
    click,
    make_enrollment,
    make_submission,
)

HEADER = "code_module,code_presentation,id_student,id_site,date,sum_click"
EDGE_CASE_PRESENTATION = {
    "code_module": ' odd, "module"\n',
    "code_presentation": "2021Z",
}

EDGE_CASE_ROWS = {
    "student_info": [
        make_enrollment(1),
        make_enrollment(
            2, final_result="Fail ", gender="", region='Line\nbreak, "quoted" \\'
        ),
        make_enrollment(
            3, final_result="Fail", imd_band="(missing)", region="${env:HOME}"
        ),
        make_enrollment(
            4, final_result="Withdrawn", imd_band="nan", studied_credits=-5
        ),
        make_enrollment(5, final_result="", age_band=" 65+ ", region="\U0001f393\r"),
        make_enrollment(-6, final_result="Pass", num_of_prev_attempts=2_000_000_000),
        make_enrollment(1, **EDGE_CASE_PRESENTATION, final_result="Fail"),
    ],
    "student_vle": [
        click(2, None, None, None),
        click(2, 3, 0),
        click(3, 5, 4),
        click(3, 6, -4, load_day=30),
        *[click(4, day, 2, site=day, load_day=day % 50) for day in range(-200, 30)],
        *[
            click(5, 21, 2_000_000_000, site=-(2**63), load_day=day)
            for day in (22, 23, 36)
        ],
        click(5, 7, None, site=2**63 - 1),
        click(-6, 14, 1, site=None),
        click(1, 2, 9, **EDGE_CASE_PRESENTATION),
        click(99, 1),
    ],
    "vle": [
        *[(site, f"type {site % 70}") for site in range(-150, 20)],
        *[(1, name) for name in ("type 1", "type 69", "(unknown)", None)],
    ],
    "assessments": [
        make_assessment(1, 7),
        make_assessment(2, 21),
        make_assessment(3, 22),
        make_assessment(4, None),
    ],
    "student_assessment": [
        make_submission(2, 3, 10, 80.0),
        make_submission(3, 2, 40, 70.0, load_day=41),
        make_submission(3, 4, 1, 33.25),
        make_submission(4, 1, 8, None),
        make_submission(4, 1, None, 120.0, load_day=30),
        make_submission(5, 4, None, None),
        make_submission(5, 77, 3, -1.0),
        make_submission(99, 1, 7, 50.0),
    ],
    "feedback": [
        (-1, None, None, None, None, None),
        (-2, 1, "ALG101", 1, "", "positive"),
        (
            -3,
            1,
            "ALG101",
            1,
            ' "No SUBTITLES",\r\nsaid\tthe \\"note\\" ',
            "another label",
        ),
        (-4, 1, "alg101", -3, "x" * 50_000 + " deBUGging", "technical_issue"),
        (-5, 1, "", 2, "too\u00a0fast, couldn\u2019t access \U0001f62b", "pacing"),
        (-6, 1, "ALG101", None, "null", None),
        (-7, 1, "ALG101", 2, "\r", None),
    ],
    "vle_exports": [
        (-1, ""),
        (-2, "\ufeff"),
        (-3, f"\n\r\n{HEADER}\nA,B,1,2,3,4\r"),
        (-4, f'\ufeff{HEADER}\r\n"A"," ",-0,"",007,\r\n""\r\n,,,,,\r\nA,B,1,2,3,4,5'),
        (
            -5,
            f"{HEADER}\nA,B,+1,2,3,4\nA,B,1,2,2147483648,4\nA,B,1,2,3, 4\nA,B,\u0661,2,3,4",
        ),
        (
            -6,
            f"{HEADER}\nA,B,9223372036854775808,2,3,4\nA,B,-9223372036854775808,2,-2147483648,4",
        ),
        (-7, f"{HEADER.upper()}\nA,B,1,2,3,4\n"),
    ],
    "advisor_requests": [
        *[(-i, 1, None, None, "catch_up") for i in range(1, 20)],
        (-20, 1, "ALG101", None, "far_out"),
        (-21, 1, "ALG101", "2021Z", "as_is"),
        (-22, 4, None, "2023A", "wrong_case"),
        (-23, 99, None, None, "as_is"),
    ],
    "scenarios": [
        ("far_out", "vle_diversity", 1e300),
        ("far_out", "early_clicks", -1e300),
        ("wrong_case", "Early_Clicks", None),
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    for name, schema in INPUT_TABLES.items():
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS.get(name, []))
        sample = pq.read_table(source_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{name}.parquet"
        )
