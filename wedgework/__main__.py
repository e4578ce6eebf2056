from wedgework.cli import main

main()
