"""Tests for the profile, hobby and activity export readers. All records and corrupt files are synthetic."""

import gzip
import json
from zipfile import ZipFile

import pytest
from matchlake.sources.activity import parse_documents, unnest_elements
from matchlake.sources.exports import Source, read_activity, read_profiles
from matchlake.sources.hobby_xml import parse_hobby_records
from matchlake.sources.ingest import UNREADABLE_LINES, ingest_documents
from matchlake.sources.sheet_csv import read_sheet_exports
from matchlake.sources.workbooks import read_workbooks
from tests.support import (
    at,
    document,
    make_df,
    like,
    message,
    rows,
    settings,
    values,
    xml_record,
)

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
SHARED_STRINGS = ["E-Mail", "Geschlecht", "Interessiert an", "Geburtsdatum", "Telefon"]
HEADER_ROW = (
    "<row>"
    + "".join(f'<c t="s"><v>{index}</v></c>' for index in range(len(SHARED_STRINGS)))
    + "</row>"
)


def parse_xml_texts(spark, texts):
    return parse_hobby_records(
        make_df(
            spark, "hobby_xml", [(seq, "a.xml", text) for seq, text in enumerate(texts)]
        )
    )


def write_workbook(path, sheet_rows, workbook_properties=""):
    """Write a realistic XLSX workbook with shared strings, styles and a sheet order that differs from file order."""
    rich_text = (
        "<si><r><t>kim</t></r><r><t>@x.test</t></r><rPh><t>phonetic</t></rPh></si>"
    )
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="links">{workbook_properties}'
        '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="links">'
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{''.join(f'<si><t>{t}</t></si>' for t in SHARED_STRINGS)}{rich_text}</sst>",
        "xl/styles.xml": f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="170" formatCode="dd\\.mm\\.yyyy"/>'
        '<numFmt numFmtId="171" formatCode="[Red]0"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
        '<xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{HEADER_ROW * 3}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_rows}</sheetData></worksheet>",
    }
    with ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)


def test_xml_record_must_be_single_well_formed_user_element(spark):
    invalid_xml = [
        None,
        "",
        "<user><email>a</email>",
        "<user><email>a</name></user>",
        "<User><email>a</email></User>",
        "<users><user><email>a</email></user></users>",
        "<user><email>a</email></user>junk",
        "<user><email>a</email></user><user></user>",
        "<user/><other/>",
        "<user><email>a</email><?xml version='1.0'?></user>",
        "<![CDATA[]]><user><email>a</email></user>",
        "<user><email>a</email></user><![CDATA[]]>",
        "<user><email>a&nbsp;</email></user>",
        "<user><email>a & b</email></user>",
        "<user><email>a</email><!-- a -- b --></user>",
        "<user><email<!-- c -->>a</email></user>",
        "<user><email>a</email><note><open></note></user>",
        '<!DOCTYPE user [<!ENTITY e SYSTEM "file:///etc/hostname">]><user><email>&e;</email></user>',
    ]
    assert rows(
        parse_xml_texts(spark, invalid_xml), "readable", "email", "hobbies"
    ) == [(False, None, [])] * len(invalid_xml)


def test_xml_parser_uses_first_direct_child_with_matching_case(spark):
    email_by_xml = {
        "<user/>": None,
        '<user id="a>b"/>': None,
        "<user><email/><email>b</email></user>": None,
        "<user><Email>a</Email><EMAIL/><email>b</email></user>": "b",
        "<user><old><email>a</email></old><email>b</email></user>": "b",
        '<?xml version="1.0"?>\n<user id="1"><email value="x">B</email></user >\n<!-- end -->': "b",
        "<user><email>a<!-- c --> <!-- d -->&#98;</email></user>": "a b",
        "<user><email><![CDATA[<Email><!-- & -->]]>&amp;</email></user>": "<email><!-- & -->&",
        "<user><email>a<b>c</b>d</email></user>": "a",
        "<user><email>null</email></user>": "null",
    }
    expected = [(seq, True, email) for seq, email in enumerate(email_by_xml.values())]
    assert (
        rows(parse_xml_texts(spark, email_by_xml), "seq", "readable", "email")
        == expected
    )


def test_blank_and_duplicate_hobbies_count_toward_limit(spark):
    record = xml_record(1, "a", hobbies=["a", "", "a", "\u00a0b ", "c", "d"])
    assert values(parse_xml_texts(spark, [record[2]]), "hobbies") == [
        ["a", "a", "b", "c"]
    ]


def test_json_line_must_be_single_well_formed_object(make_data, store):
    invalid_json = [
        "",
        "null",
        "7",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'_id': 'a'}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"likes": 1}',
    ]
    lines = [
        (seq, "a.jsonl", text)
        for seq, text in enumerate([" {} ", '{"app": {"likes": [1]}}', *invalid_json])
    ]
    ingested = ingest_documents(
        make_data(activity_docs=lines).source("activity_docs"), store
    )
    assert values(ingested[UNREADABLE_LINES], "unreadable_json") == sorted(invalid_json)


def test_unnest_preserves_positions_and_flags_invalid_timestamps(spark):
    lines = [
        document(
            1,
            "A",
            likes=[like("b", time=""), None, like("c", time="soon")],
            messages=[message("d", "hi")],
        )
    ]
    elements_df = unnest_elements(
        parse_documents(
            make_df(spark, "activity_docs", [*lines, document(2, "B", likes=None)])
        )
    )
    assert rows(
        elements_df,
        "kind",
        "pos",
        "owner_email",
        "target_email",
        "conversation_id",
        "bad_time",
    ) == [
        ("like", 1, "A", "b", None, False),
        ("like", 2, "A", None, None, False),
        ("like", 3, "A", "c", None, True),
        ("message", 1, "A", "d", 1, False),
    ]


def test_json_lines_preserve_order_across_files_and_splits(spark, tmp_path):
    lines = [json.dumps({"_id": str(doc_id)}) for doc_id in range(300)]
    (tmp_path / "B.jsonl").write_text("\r\n".join(lines[:200]) + "\n\n")
    (tmp_path / "a.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[200:]).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows(
            read_activity(spark, Source(str(tmp_path), "jsonl")).records,
            "seq",
            "line_no",
            "doc_json",
        )
    assert actual == list(
        zip(range(1, 301), [*range(1, 201), *range(1, 101)], lines, strict=True)
    )


def test_all_workbook_cell_types_are_read_as_strings(spark, tmp_path):
    write_workbook(
        tmp_path / "a.xlsx",
        HEADER_ROW
        + '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="D2" s="1"><v>32939</v></c>'
        '<c s="3"><v>351555</v></c></row>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t> w_x000D_</t></is></c><c t="e"><v>#N/A</v></c>'
        '<c s="2"><v>32939.5</v></c></row>'
        '<row><c r="AA5" t="str"><v>ignored</v></c></row>',
    )
    write_workbook(
        tmp_path / "b.xlsx",
        HEADER_ROW + '<row><c r="D2" s="1"><v>1</v></c></row>',
        '<workbookPr date1904="1"/>',
    )
    records_df = read_workbooks(spark, str(tmp_path)).records
    assert rows(
        records_df,
        "workbook",
        "sheet_row",
        "email",
        "gender",
        "interest",
        "birthdate",
        "phone",
        "name",
    ) == [
        ("a.xlsx", 2, "kim@x.test", None, None, "07.03.1990", "351555", None),
        ("a.xlsx", 4, None, " w\r", None, "07.03.1990", None, None),
        ("a.xlsx", 5, None, None, None, None, None, None),
        ("b.xlsx", 2, None, None, None, "02.01.1904", None, None),
    ]


def test_corrupt_and_incomplete_workbooks_are_rejected(spark, tmp_path):
    (tmp_path / "a.xlsx").write_text("no archive")
    write_workbook(tmp_path / "b.xlsx", HEADER_ROW * 2 + "<row>")
    write_workbook(tmp_path / "c.xlsx", '<row><c t="s"><v>0</v></c></row>' * 2)
    export = read_workbooks(spark, str(tmp_path))
    assert export.records.isEmpty()
    reasons = dict(rows(export.refused_files))
    assert reasons.keys() == {"a.xlsx", "b.xlsx", "c.xlsx"}
    assert reasons["c.xlsx"] == "missing columns: gender, interest"


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffE-Mail,Notiz,Geschlecht,Interessiert an\r\n" a ""b"", c",x,m,w\r\n,,,\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(
        'Interessiert an,"Straße Nr, PLZ, Ort",Geschlecht,E-Mail\n ,"x\ny",w,007\n',
        "utf-8",
    )
    (tmp_path / "c.csv").write_text("Telefon,Geschlecht\n1,m\n")
    (tmp_path / "d.CSV").write_text(
        f'"two\nlines",Geschlecht{"," * 37}Interessiert an,E-Mail\nx,m{"," * 37}w,a\n'
    )
    export = read_sheet_exports(spark, str(tmp_path))
    assert rows(
        export.records,
        "workbook",
        "sheet_row",
        "email",
        "gender",
        "interest",
        "address",
    ) == [
        ("a.csv", 2, ' a "b", c', "m", "w", None),
        ("a.csv", 3, None, None, None, None),
        ("b.csv", 2, "007", "w", None, "x\ny"),
        ("d.CSV", 2, "a", "m", "w", None),
    ]
    assert rows(export.refused_files) == [("c.csv", "missing columns: email, interest")]


def test_source_format_is_parsed_and_validated(spark):
    assert Source.parse("xlsx=/in/a=b") == Source("/in/a=b", "xlsx")
    assert Source.parse("/in/day=1") == Source("/in/day=1", "parquet")
    with pytest.raises(ValueError, match="xml"):
        read_profiles(spark, Source("/in", "xml"))


def test_decodes_extended_json_and_flags_only_invalid_elements(spark):
    sent_messages = [
        message("b", "plain", "17.03.2024 07:39", 36),
        message("b", "quoted", {"$date": "2024-03-17T07:39:00.000Z"}, "36"),
        message(
            "b",
            "wrapped",
            {"$date": {"$numberLong": "1710661140000"}},
            {"$numberLong": "36"},
        ),
        message("b", "bad", {"$date": {"$numberLong": "9" * 18}}, 3.5),
    ]
    documents_df = parse_documents(
        make_df(spark, "activity_docs", [document(1, "a", messages=sent_messages)])
    )
    elements_df = unnest_elements(documents_df, ["dd.MM.yyyy HH:mm"])
    assert rows(
        elements_df, "pos", "zeitstempel", "conversation_id", "bad_time", "bad_number"
    ) == [
        *((pos, at("2024-03-17 07:39"), 36, False, None) for pos in (1, 2, 3)),
        (4, None, None, True, "3.5"),
    ]
