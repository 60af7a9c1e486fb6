import pickletools

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True, scope="package")
def self_contained_tasks():
    """Fail if a serialized task would require the executor to import ``kinlake``."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_import_check(serializer, task):
        pickled = original_dumps(serializer, task)
        opcode_args = []
        memo = []
        for opcode, arg, _ in pickletools.genops(pickled):
            if opcode.name == "STACK_GLOBAL":
                assert not opcode_args[-2].startswith("kinlake"), opcode_args[-2:]
            if opcode.name == "MEMOIZE":
                memo.append(opcode_args[-1])
            elif opcode.name != "FRAME":
                opcode_args.append(memo[arg] if opcode.name.endswith("BINGET") else arg)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)
        yield
