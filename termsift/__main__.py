"""Run one named job over a folder of raw tables.

    python -m termsift default_feature_selection /data/tables --show 20
    python -m termsift training_matrix /data/tables --out /data/out/matrix

Without --out the first rows are printed; with --out the result is written as
Parquet.  --master picks the Spark master when no session is configured.
"""

from __future__ import annotations

import argparse

from termsift import jobs
from termsift.session import local_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and n not in {"rules_of", "training_docs", "merged_posts", "table", "scratch_path"})
    parser = argparse.ArgumentParser(prog="termsift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=names)
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", default="*")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
