from tourmart.catalog import all_jobs
from tourmart.cli import main

if __name__ == "__main__":
    main(jobs=all_jobs(["tourmart.llm.jobs"]))
