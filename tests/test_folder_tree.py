"""Reading plain files as a delivery log."""

import os

from ledgerlens.operators.extract import extract_agg_trans
from ledgerlens.sources.folder_tree import read_folder_tree
from ledgerlens.sources.landed import current_versions, state_tree_files

# made-up files: odd names, an empty one, broken JSON, line breaks and outer white space
FILES = {
    "a b/x&y/%41+ü/1.json": ' {"a":\n1}\n',
    "a b/empty.json": "",
    "a b/blank.json": " \n",
    "Broken.json": "{",
    "aggregated/transaction/country/c/state/north & south/2023/2.json":
        '{"data": {"transactionData": [{"name": "upi", "paymentInstruments": [{"count": 3, "amount": 1.5}]}]}}',
}


def test_a_tree_becomes_a_delivery_log(spark, scratch):
    root = f"{scratch}/data root"
    for name, text in {**FILES, "notes.txt": "no", "a b/1.json.partial": "no"}.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as f:
            f.write(text)
        os.utime(f"{root}/{name}", (1_700_000_000, 1_700_000_000))
    log = read_folder_tree(spark, root)
    assert {r.path: r.content for r in log.collect()} == FILES
    assert [r[0] for r in log.selectExpr("unix_seconds(modified_at)").distinct().collect()] == [1_700_000_000]
    docs = current_versions(state_tree_files(log, "aggregated/transaction/country/c"))
    assert [tuple(r) for r in extract_agg_trans(docs).collect()] == [("north & south", 2023, 2, "upi", 3, 1.5)]


def test_a_tree_without_json_files_is_an_empty_log(spark, scratch):
    os.makedirs(f"{scratch}/none/deep")
    assert read_folder_tree(spark, f"{scratch}/none").count() == 0


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    for i in range(1500):
        os.makedirs(f"{scratch}/many/{i % 12}", exist_ok=True)
        with open(f"{scratch}/many/{i % 12}/{i}.json", "w") as f:
            f.write(str(i))
    log = read_folder_tree(spark, f"{scratch}/many")
    assert log.rdd.getNumPartitions() <= 5 * spark.sparkContext.defaultParallelism
    assert log.selectExpr("sum(int(content))").first()[0] == sum(range(1500))
