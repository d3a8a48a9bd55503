from tallyhouse.sources import storage


def test_file_content_batches_are_bounded_by_size():
    files = ((i, {"content": bytes(2**19)}) for i in range(40))
    batches = [indices for indices, _ in storage._batch_results(files)]
    assert sum(batches, []) == list(range(40))
    assert max(map(len, batches)) <= 4
