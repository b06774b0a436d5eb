"""Reading runs straight from files on disk: manifest, line numbers across splits, documents."""

import os
import tempfile

import pytest

from fileintake.plans.folder import folder_report, process_folder
from fileintake.sources.files import read_uploads

HEADER = "fecha,producto,categoria,precio_unitario,cantidad,descuento"


@pytest.fixture()
def upload_dir():
    root = tempfile.mkdtemp(prefix="fileintake-files-")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    os.makedirs(os.path.join(a, "nested"))
    os.makedirs(b)
    sale = "2025-05-01,Lamp,Home,4.50,2,0"

    def put(folder, name, text, mode="w"):
        with open(os.path.join(folder, name), mode, newline="") as f:
            f.write(text)

    put(a, "ventas enero.csv", "\n".join([HEADER, sale, "", sale, "bad,line"]) + "\n")
    put(a, "crlf.csv", "\r\n".join([HEADER, sale, sale]))
    put(a, "header.csv", HEADER)
    put(a, "empty.log", "")
    put(a, "app.log", "2025-05-01 10:00:00 [INFO] [Main] up\n\n2025-05-01 10:00:01 [warn] [Main] disk\n")
    put(a, "docs.json", '{"usuarios":[{"activo":true},{"activo":0}],"sesiones":[]}')
    put(a, "upper.CSV", HEADER)
    put(a, "notes.txt", "x")
    put(a, "_hidden.csv", HEADER)
    put(os.path.join(a, "nested"), "inner.csv", HEADER)
    put(b, "ventas enero.csv", "\n".join([HEADER, sale]))
    big = [HEADER] + [f"2025-05-01,P{i},C,{i % 50 + 1}.25,{i % 7},5" for i in range(6000)]
    put(b, "big.csv", "\n".join(big) + "\n")
    yield root, a, b


def test_manifest_and_lines(spark, upload_dir):
    root, a, b = upload_dir
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        up = read_uploads(spark, [a, b, os.path.join(root, "gone.csv")], run_id=7)
        files = {(r.file_path.rsplit("/", 2)[-2], r.file_name): r for r in up.upload_files.collect()}
        names = {n for _, n in files}
        assert "_hidden.csv" not in names and "inner.csv" not in names
        assert files[("a", "empty.log")].size_bytes == 0
        assert [r.size_bytes for k, r in files.items() if k[1] == "gone.csv"] == [None]
        assert len([k for k in files if k[1] == "ventas enero.csv"]) == 2
        big_id = files[("b", "big.csv")].file_id
        lines = {(r.file_id, r.line_no): r.line for r in up.csv_lines.collect()}
        with open(os.path.join(b, "big.csv"), newline="") as f:
            expected = f.read().split("\n")[:-1]
        got = [lines[(big_id, n)] for n in range(1, len(expected) + 1)]
        assert got == expected
        crlf_id = files[("a", "crlf.csv")].file_id
        assert lines[(crlf_id, 1)].endswith("\r") and (crlf_id, 3) in lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_process_folder(spark, upload_dir):
    root, a, b = upload_dir
    rows = {r.file_name + ("@b" if "/b/" in r.file_path else ""): r for r in process_folder(spark, [a, b, os.path.join(root, "gone.csv")]).collect()}
    assert rows["ventas enero.csv"].status == "partial" and rows["ventas enero.csv"].valid_records == 2
    assert rows["ventas enero.csv@b"].status == "success"
    assert rows["crlf.csv"].status == "success" and rows["crlf.csv"].valid_records == 2
    assert rows["header.csv"].status == "success" and rows["header.csv"].valid_records == 0
    assert rows["empty.log"].status == "success" and rows["empty.log"].total_lines == 0
    assert (rows["app.log"].total_lines, rows["app.log"].n_info, rows["app.log"].n_warn) == (2, 1, 1)
    assert (rows["docs.json"].total_users, rows["docs.json"].active_users) == (2, 2)
    assert rows["upper.CSV"].error_class == "unsupported" and rows["notes.txt"].error_class == "unsupported"
    assert rows["gone.csv"].error_class == "missing"
    assert rows["big.csv@b"].valid_records == sum(1 for i in range(6000) if i % 7 > 0)
    report = folder_report(spark, [a]).first().report
    assert "Failed files" in report and "docs.json" in report
