"""Look up a runnable query by name in the plans modules."""

from starforge.plans import arrivals, jobs, music



def resolve(name: str):
    for mod in (music, arrivals, jobs):
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
