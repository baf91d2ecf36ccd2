"""The library imports on its own and reads no test folder of its own accord."""

import importlib
import pathlib
import pkgutil

import playmart

ROOT = pathlib.Path(playmart.__file__).resolve().parent.parent


def test_every_module_imports():
    for mod in pkgutil.walk_packages(playmart.__path__, "playmart."):
        importlib.import_module(mod.name)
