"""The whole chain on CSV files: topic records and a database copy land as CSV, then refresh."""
from tidewater.plans import finance as fin
from tidewater.plans.refresh import refresh
from tidewater.sources.landing import read_csv_lines, stream_csv_lines
from tidewater.streaming.tables import await_all, start_append


FILES = {
    "a.csv": 'transaction_id,customer_id,spend\n1,CUS1,5\n2,"CUS ""2"", x\n\\y",n/a\n',
    "b.csv": 'spend,customer_id,transaction_id,zone,"note, long"\n7, CUS3 ,3,,"é"\n8,"",4,z\n',
    "c.csv": "customer_id,spend,transaction_id\n",
}


def test_files_with_different_headers(spark, scratch):
    """Columns in another order, missing, added by a later file, and cells beyond the header."""
    for name, text in FILES.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    for _ in range(2):  # the second run finds nothing new
        await_all([start_append(fin.bronze_transactions(stream_csv_lines(spark, scratch)), f"{scratch}/_bronze", f"{scratch}/_checkpoint")])
    rows = spark.read.parquet(f"{scratch}/_bronze")
    found = {r.transaction_id: (r.customer_id, r.spend, r._rescued_data, r._source_line) for r in rows.collect()}
    assert rows.count() == 4 and found == {
        1: ("CUS1", 5, None, 1), 2: ('CUS "2", x\n\\y', None, '{"spend":"n/a"}', 2),
        3: (" CUS3 ", 7, '{"note, long":"é"}', 1), 4: ("", 8, '{"zone":"z"}', 2)}


def test_lines_hold_no_cells_behind_their_last_one(spark, scratch):
    """However many columns a file may have, a line costs what it holds; cells beyond the header keep their place as name."""
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write("transaction_id,customer_id,spend\n1,CUS1,5\n2\n3,CUS3,7,,late\n")
    lines = read_csv_lines(spark, scratch)
    assert {r.line_no: len(r.cells) for r in lines.collect()} == {1: 3, 2: 1, 3: 5}
    assert max(len(r.names) for r in lines.collect()) == 5
    rows = {r.transaction_id: (r.customer_id, r.spend, r._rescued_data) for r in fin.bronze_transactions(lines).collect()}
    assert rows[1] == ("CUS1", 5, None) and rows[2] == (None, None, None)
    assert rows[3][:2] == ("CUS3", 7) and '"_5":"late"' in rows[3][2]


def test_many_small_files_are_looked_up_in_few_tasks(spark, scratch):
    """Each micro-batch looks up its files in a number of tasks that does not grow with them."""
    for i in range(150):
        with open(f"{scratch}/{i}.csv", "w", encoding="utf-8") as file:
            file.write(f"transaction_id\n{i}\n")
    tracker = spark.sparkContext.statusTracker()
    query = start_append(fin.bronze_transactions(stream_csv_lines(spark, scratch)), f"{scratch}/_bronze", f"{scratch}/_checkpoint")
    await_all([query])
    tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert spark.read.parquet(f"{scratch}/_bronze").count() == 150
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
