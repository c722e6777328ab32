from rinkflow.cli import main
from rinkflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
