"""CSV ingestion with changing headers.  All files are made up for the test."""

from tierflow.streaming import csv_headers


def test_values_stay_under_their_names(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in")

    def deliver(name, text):
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as file:
            file.write(text)

    def run():
        bronze = csv_headers.ingest_csv(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/schema",
                                        "people", ["id", "name", "zip"])
        return bronze, {(r.id, r.name, r.zip, r.asDict().get("tier")) for r in bronze.collect()}

    deliver("a", 'id,name,zip\n1," A, ""x""\r\nB ",00501\n2,,""\n')
    first = {("1", ' A, "x"\r\nB ', "00501", None), ("2", None, None, None)}
    assert run()[1] == first
    deliver("b", "id,tier,zip,name\n3,gold,00502,C\n")
    deliver("c", "zip,id\n00503,4\n")
    for _ in range(2):
        bronze, rows = run()
        assert rows == first | {("3", "C", "00502", "gold"), ("4", None, "00503", None)} and bronze.count() == 4
    assert bronze.filter("_ingest_timestamp IS NULL OR _datasource != 'people'").isEmpty()
