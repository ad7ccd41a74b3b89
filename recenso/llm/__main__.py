from recenso.cli import main
from recenso.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs=jobs))
