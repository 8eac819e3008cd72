from macroframe.cli import main

main()
