"""Tests for scanning a mounted file system. All files, valid or malformed, are synthetic."""

from threadmill.session import BATCH_BYTES
from threadmill.sources import folders


def test_distributed_file_listing_matches_native_spark_scan(spark, tmp_path):
    contents = {
        "name_users/user[bot] 100% é+#?{}.json": "{\r\n'é'}".encode(),
        "name_users/empty.json": b"",
        "name_users/.hidden": b"1",
        "name_users/_hidden": b"2",
        "name_users/deeper/inner.json": b"3",
        ".dotted_users/one.json": b"4",
        **{f"long_users/{number}.json": b"x" * BATCH_BYTES for number in range(3)},
        **{f"long_users/short{number}.json": b"5" for number in range(60)},
    }
    for name, content in contents.items():
        (tmp_path / "owner" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "owner" / name).write_bytes(content)
    files_df = folders.scan_flat_files(spark, str(tmp_path), "profile_files")
    assert not any(uri.endswith(".json") for uri in files_df.inputFiles())

    def collect_file_metadata(df):
        return sorted(
            df.selectExpr("path", "md5(payload)", "modified_at", "file_id").collect()
        )

    expected = collect_file_metadata(
        folders._scan_with_spark(spark, f"{tmp_path}/*/*_users")
    )
    assert len(expected) == 66 and collect_file_metadata(files_df) == expected
