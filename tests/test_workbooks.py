"""Workbook decoding on a tiny hand-built workbook: shared and rich-text strings, booleans, gaps."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from sellscope.plans import imports
from sellscope.sources import workbooks
from sellscope.sources.workbooks import sheet_rows

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook() -> bytes:
    """A made-up two-sheet workbook; only the first sheet (rId5, stored as sheet2.xml) is data."""
    shared = (
        f'<sst xmlns="{_NS}"><si><t>Sell through\r\nvalor</t></si><si><r><t>Nome </t></r><r><t>Produto</t></r></si>'
        "<si><t>BALA</t></si></sst>"
    )
    first = (
        f'<worksheet xmlns="{_NS}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>Ativo</t></is></c></row>'
        '<row r="2"><c r="A2"><v>12.5</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="D3" t="b"><v>0</v></c></row>'
        "</sheetData></worksheet>"
    )
    other = f'<worksheet xmlns="{_NS}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Dados" sheetId="2" r:id="rId5"/><sheet name="Outra" sheetId="1" r:id="rId4"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_REL}">'
        '<Relationship Id="rId4" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId5" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": shared,
        "xl/worksheets/sheet1.xml": other,
        "xl/worksheets/sheet2.xml": first,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_sheet_rows_decode_every_cell_kind():
    rows = list(sheet_rows(_workbook()))
    assert rows == [
        (1, ["Sell through\nvalor", None, "Nome Produto", "Ativo"]),
        (2, ["12.5", None, "BALA", "TRUE"]),
        (3, [None, None, None, "FALSE"]),
    ]


def test_folder_of_workbooks_by_normalized_header(spark, tmp_path):
    (tmp_path / "lote_1.xlsx").write_bytes(_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "broken.xlsx").write_text("no archive, made up for the test")
    files = workbooks.read_folder(spark, str(tmp_path))
    rows = workbooks.workbook_rows(files, key="path")
    wanted = workbooks.columns_of(F.col("cells"), ["Sell through valor", "Nome Produto", "Ausente"])
    assert sorted(tuple(r) for r in rows.where("error is null").select("row_number", *wanted).collect()) == [(2, "12.5", "BALA", None), (3, None, None, None)]
    assert ["BadZipFile" in r.error for r in rows.where("error is not null").collect()] == [True]
    heads = sorted((r.position, r.header) for r in workbooks.workbook_headers(files, key="path").collect())
    assert heads == [(1, "Sell through\nvalor"), (2, None), (3, "Nome Produto"), (4, "Ativo")]


def _single_sheet(headers: list[str], cells: list[str]) -> bytes:
    """A made-up workbook with one data row; ``cells`` are its cells in XML. Style 1 is a date format."""
    head = "".join(f'<c t="inlineStr"><is><t>{h}</t></is></c>' for h in headers)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_REL}"><Relationship Id="r1" Type="worksheet" Target="/xl/s.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{_NS}"><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/><numFmt numFmtId="171" formatCode="0.00&quot; dm&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/s.xml": f'<worksheet xmlns="{_NS}"><sheetData><row r="1">{head}</row><row r="4">{"".join(cells)}</row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_workbooks_of_both_feeds_reach_the_clean_tables(spark, tmp_path):
    text = lambda t: f'<c t="inlineStr"><is><t>{t}</t></is></c>'
    sell_in = _single_sheet(
        ["Calendario[Mês/Ano]", " FATO[P.NF.Operacao]\t", "Produto[Cod. Produto]", "[SumP_NF_ValTotal]", "[SumPeso_Liquido]", "[SumP_NF_Quantidade]", "Produto[P.Produtos.Nome]"],
        [text("mar 2024"), text("Venda"), "<c><v>100001</v></c>", "<c><v>1234E-2</v></c>", '<c s="2"><v>1.2E-2</v></c>', "<c><v>12.9999999</v></c>", '<c t="e"><v>#N/A</v></c>'],
    )
    sell_out = _single_sheet(
        ["Sell through unidade", "Ano/Mês", "Sell through valor", "Cód Produto (SKU)", "Nome Produto"],
        ["<c><v>7</v></c>", '<c s="1"><v>45352</v></c>', text("R$ 5,50"), text("9"), text("NA")],
    )
    books = [(1, "sell_in", "a", sell_in), (2, "sell_out", "b", sell_out), (3, "sell_out", "c", b"broken, made up for the test")]
    spark.createDataFrame(books, "workbook_id long, feed string, file_name string, content binary").write.parquet(str(tmp_path / "workbooks.parquet"))
    found = sorted(tuple(map(str, r)) for r in imports.import_workbooks(spark, str(tmp_path), str(tmp_path / "out")).collect())
    assert found == [
        ("1", "4", "sell_in", "2024-03-01", "100001", "None", "12.340000", "12"),
        ("2", "4", "sell_out", "2024-03-01", "9", "None", "5.500000", "7"),
    ]
    assert [r.workbook for r in spark.read.parquet(str(tmp_path / "out/workbook_import/unreadable")).collect()] == [3]


def test_delivered_workbooks(spark, mid_dir):
    assert imports.read_workbooks(spark, mid_dir).where("error is null").count() > 100
    assert {"sku", "operation", "amount"} <= set(imports.conformed_sell_in(spark, mid_dir).columns)
    assert "quantity" not in imports.conformed_sell_in(spark, mid_dir).columns
    names = {r[0] for r in imports.header_inventory(spark, mid_dir).select("normalized").distinct().collect()}
    assert names <= {*imports.SELL_IN_HEADER_MAP, *imports.SELL_OUT_HEADER_MAP}


def test_damaged_workbooks_do_not_stop_the_others(spark):
    """Files made up for the test: cut off, overwritten in part, no workbook, empty; each gives one error row."""
    whole = _workbook()
    damaged = [whole[: len(whole) // 2], b"not a workbook", b"", None]
    damaged += [whole[:at] + bytes([whole[at] ^ 0x5A]) * 40 + whole[at + 40 :] for at in range(0, len(whole) - 40, 97)]
    books = spark.createDataFrame([(0, whole), *enumerate(damaged, 1), (999, whole)], "workbook_id long, content binary")
    rows = workbooks.workbook_rows(books).collect()
    assert sorted(r.workbook for r in rows if r.error is None and r.workbook in (0, 999)) == [0, 0, 999, 999]
    assert {r.workbook for r in rows} == set(range(len(damaged) + 1)) | {999}
    assert {1, 2, 3, 4} <= {r.workbook for r in rows if r.error is not None}
    assert all(sum(r.workbook == b for r in rows) == 1 for b in {r.workbook for r in rows if r.error is not None})


def test_import_report_counts_what_became_of_each_file(spark, small_dir):
    found = {r.delivery_id: r for r in imports.workbook_import_report(spark, small_dir).collect()}
    inbox = spark.read.parquet(f"{small_dir}/workbook_inbox.parquet").collect()
    assert set(found) == {r.delivery_id for r in inbox}
    for r in inbox:
        try:
            lines = sum(1 for _ in sheet_rows(r.content)) - 1
        except workbooks.UNREADABLE:
            lines = None
        report = found[r.delivery_id]
        assert (report.readable, report.lines_read) == (lines is not None, lines or 0)
        assert report.lines_clean + report.lines_quarantined <= report.lines_read
    assert {r.readable for r in found.values()} == {True, False} and sum(r.amounts_unreadable for r in found.values()) > 0
