from tractile import cli
from tractile.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(jobs))
