"""Every batch job by name: the functions of the job modules that take a session and a catalog's folder."""

from __future__ import annotations

from inspect import isfunction, signature

from tidemark.jobs import fact_jobs

JOBS = {
    name.removesuffix("_job"): job
    for module in (fact_jobs,)
    for name, job in vars(module).items()
    if isfunction(job) and job.__module__ == module.__name__ and list(signature(job).parameters)[:2] == ["spark", "data_dir"]
}
